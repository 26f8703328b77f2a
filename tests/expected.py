"""Brute-force expected results for the queries that cannot be expressed in SQL."""

import math
from collections import defaultdict
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

from kentro.queries.ingest import EVENT_POINTS_SQL
from kentro.queries.saved_models import SCREENED_POINTS_SQL, TOP_CENTERS_SQL
from kentro.queries.shared_sql import WITH_INPUTS_SQL, is_valid_sql
from tests import brute_force as brute
from tests.brute_force import OnlineModel

VARIANTS = {
    "online": (30, None),
    "two_stage": (7, math.sqrt),
    "two_stage_linear": (3, float),
}


def select_columns(rows, columns):
    return [{name: row[name] for name in columns.split()} for row in rows]


def group_by_key(rows, key="model_key"):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def column_values(rows, column="features"):
    return [row[column] for row in rows]


@cache
def read(tables, select):
    return tables.sql(f"{WITH_INPUTS_SQL} {select}")


def load_keyed_points(tables, order="point_id"):
    return group_by_key(read(tables, f"FROM valid_points ORDER BY {order}"))


def load_file_points(tables, order="line_id"):
    select = (
        "SELECT *, line_id AS point_id FROM parsed_lines WHERE features IS NOT NULL"
    )
    return read(tables, f"{select} ORDER BY {order}")


def load_embedding_points(tables):
    select = "SELECT vec_id, vec_id AS point_id, embedding::DOUBLE[] AS features FROM embeddings"
    return read(tables, f"{select} WHERE {is_valid_sql('embedding')} ORDER BY vec_id")


def run(model, points, starts_epoch=lambda index: False):
    assignments = []
    for index, point in enumerate(points):
        if starts_epoch(index):
            model.start_epoch()
        assignment = model.take(point["point_id"], point["features"])
        assignments.append({**point, **assignment, "n_known": len(model.known)})
    return assignments


def run_by_delivery(model, points):
    return run(
        model, points, lambda i: points[i]["batch_no"] != points[i - 1]["batch_no"]
    )


@cache
def keyed_runs(tables, k=30):
    points = load_keyed_points(tables)
    models = {key: OnlineModel(k) for key in points}
    return {key: (model, run(model, points[key])) for key, model in models.items()}


@cache
def file_run(tables, variant):
    model = OnlineModel(*VARIANTS[variant])
    return model, run(
        model, load_file_points(tables), lambda index: index.bit_count() == 1
    )


def summarize_run(model, assignments):
    return {
        "n_points": len(assignments),
        "n_centers": len(model.centers),
        "n_candidates": (
            column_values(assignments, "stage").count(2) if model.gate else None
        ),
        "final_cost": model.cost,
        "squared_error": sum(
            distance * distance for distance in column_values(assignments, "distance")
        ),
    }


def load_saved_counters(tables):
    return {row["model_key"]: row for row in read(tables, "FROM saved_models")}


def saved_centers(tables):
    return group_by_key(read(tables, "FROM centers ORDER BY center_id"))


def restore_models(tables, two_stage=False):
    """Return a model for each key that has points, restored from the checkpoint."""
    counters = load_saved_counters(tables)
    centers = saved_centers(tables)
    models = {}
    for key in load_keyed_points(tables):
        state = counters.get(
            key, {"k": 50 if two_stage else 30, "cost": None, "openings": 0}
        )
        k = max(state["k"], 16)
        model_args = ((k - 11) // 5, math.sqrt) if two_stage else (k, None)
        vectors = {row["center_id"]: row["center"] for row in centers.get(key, [])}
        models[key] = OnlineModel(
            *model_args, vectors, state["cost"], state["openings"]
        )
    return models


def component_rows(
    vectors, start, weights=None, weighted=False, add=math.fsum, **extra_columns
):
    centroids, cluster_ids, _ = brute.lloyd(
        vectors, start, weights if weighted else None, add=add
    )
    for cluster_id, centroid in enumerate(centroids):
        members = (cluster_ids == cluster_id).nonzero()[0]
        weight = weights and sum(weights[member] for member in members)
        for pos, value in enumerate(centroid):
            component = {"cluster_id": cluster_id, "pos": pos, "value": value}
            yield {
                **extra_columns,
                **component,
                "n_members": len(members),
                "weight": weight,
            }


def recluster_vectors(vectors, weights=None, **extra_columns):
    initial_centroids = brute.seeds(vectors, "leading")
    return list(
        component_rows(
            vectors, initial_centroids, weights, add=brute.add_in_order, **extra_columns
        )
    )


def recluster_model(model, **extra_columns):
    ids = model.heaviest()[::-1]
    return recluster_vectors(
        [model.centers[i] for i in ids],
        [model.weights[i] for i in ids],
        **extra_columns,
    )


def centroids_from_components(components):
    return [
        column_values(rows, "value")
        for rows in group_by_key(components, "cluster_id").values()
    ]


def format_vectors(tables):
    for row in read(tables, "FROM valid_points"):
        yield {
            "point_id": row["point_id"],
            "vector_text": brute.vector_text(row["features"]),
        }


def write_assignments(tables):
    for row in read(tables, "FROM matches WHERE center_id IS NOT NULL"):
        yield {"line": f"({row['center_id']},{brute.vector_text(row['features'])})"}


def online_kmeans_keyed(tables):
    for _, assignments in keyed_runs(tables).values():
        yield from select_columns(
            assignments, "point_id model_key role center_id distance cost"
        )


def cluster_vector_files(tables):
    return select_columns(
        file_run(tables, "online")[1], "line_id role center_id distance cost"
    )


def online_kmeans_global(tables):
    assignments = run(OnlineModel(30), load_embedding_points(tables))
    return select_columns(assignments, "vec_id role center_id distance cost")


def two_stage_cluster_files(tables):
    return select_columns(
        file_run(tables, "two_stage")[1], "line_id stage role center_id distance"
    )


def two_stage_linear_cluster_files(tables):
    return select_columns(
        file_run(tables, "two_stage_linear")[1], "line_id stage role center_id distance"
    )


def two_stage_kmeans(tables, variant="two_stage"):
    for rows in load_keyed_points(tables).values():
        assignments = run(
            OnlineModel(*VARIANTS[variant]), rows, lambda index: index.bit_count() == 1
        )
        yield from select_columns(
            assignments, "point_id model_key stage role center_id distance"
        )


def two_stage_kmeans_linear(tables):
    return two_stage_kmeans(tables, "two_stage_linear")


def compare_online_variants(tables):
    return [
        {"variant": name, **summarize_run(*file_run(tables, name))} for name in VARIANTS
    ]


def centers_with_weights(tables):
    for key, (model, _) in keyed_runs(tables).items():
        for i, center in model.centers.items():
            center_fields = {
                "opened_at": model.opened_at[i],
                "center": center,
                "weight": model.weights[i],
            }
            yield {"model_key": key, "center_id": i, **center_fields}


def heaviest_event_clusters(tables):
    events = tables.sql(f"{EVENT_POINTS_SQL} ORDER BY point_id, features")
    for event_type, rows in group_by_key(events).items():
        run(model := OnlineModel(30), rows)
        for rank, i in enumerate(model.heaviest(10), start=1):
            coordinates = dict(zip(["center_value", "center_k"], model.centers[i]))
            center_fields = {"center_id": i, "weight": model.weights[i]}
            yield {
                "event_type": event_type,
                "rank": rank,
                **center_fields,
                **coordinates,
            }


def online_k_sweep(tables):
    rows = [
        {"model_key": key, "k": k, **summarize_run(*result)}
        for k in (16, 30, 50)
        for key, result in keyed_runs(tables, k).items()
    ]
    return select_columns(
        rows, "model_key k n_points n_centers final_cost squared_error"
    )


def reassign_to_final_centers(tables):
    for key, (model, assignments) in keyed_runs(tables).items():
        for row in assignments:
            distance, center_id = brute.nearest(row["features"], model.centers)
            if distance < row["distance"]:
                old = {
                    "old_center_id": row["center_id"],
                    "old_distance": row["distance"],
                }
                new = {"new_center_id": center_id, "new_distance": distance}
                yield {"point_id": row["point_id"], "model_key": key, **old, **new}


def score_last_delivery(tables):
    last_batch_no = read(tables, "SELECT max(batch_no) AS last FROM points")[0]["last"]
    for key, rows in load_keyed_points(tables).items():
        train = [row for row in rows if row["batch_no"] != last_batch_no]
        test = [row for row in rows if row["batch_no"] == last_batch_no]
        if test:
            run(model := OnlineModel(30), train)
            centers = list(model.centers.values())
            errors = {
                name: (
                    brute.squared_error(column_values(split), centers) / len(split)
                    if train
                    else None
                )
                for name, split in (("train_error", train), ("test_error", test))
            }
            counts = {
                "n_train": len(train),
                "n_test": len(test),
                "n_centers": len(centers),
            }
            yield {"model_key": key, **counts, **errors}


def snapshots_of_saved_models(tables):
    return group_by_key(tables.sql(f"{TOP_CENTERS_SQL} ORDER BY center_no")).items()


def write_snapshot_log(tables):
    for key, rows in snapshots_of_saved_models(tables):
        centers = ", ".join(map(brute.vector_text, column_values(rows, "center")))
        message = f"{key}.kms: [{centers}] {column_values(rows, 'weight')}"
        yield {"model_key": key, "n_centers": len(rows), "message": message}


def resume_clustering(tables):
    models = restore_models(tables)
    for key, rows in load_keyed_points(tables).items():
        yield from select_columns(
            run(models[key], rows), "point_id model_key role center_id distance cost"
        )


def resume_two_stage(tables):
    models = restore_models(tables, two_stage=True)
    for key, rows in load_keyed_points(tables, "batch_no, point_id").items():
        assignments = run_by_delivery(models[key], rows)
        yield from select_columns(
            assignments, "point_id model_key stage role center_id distance"
        )


def save_model_state(tables):
    counters = load_saved_counters(tables)
    centers = saved_centers(tables)
    points = load_keyed_points(tables)
    models = restore_models(tables)
    for key in {*counters, *centers, *points}:
        state = counters.get(key, dict.fromkeys(["k", "cost", "openings"]))
        weights = [
            1 if w is None else w for w in column_values(centers.get(key, []), "weight")
        ]
        action, n_centers = "kept", len(weights)
        if model := models.get(key):
            run(model, points[key])
            state = {"k": model.k, "cost": model.cost, "openings": model.openings}
            action = "updated" if key in counters or key in centers else "inserted"
            n_centers = len(model.centers)
        totals = {
            "n_centers": n_centers,
            "total_weight": sum(weights) + len(points.get(key, [])),
        }
        yield {
            "model_key": key,
            "action": action,
            **select_columns([state], "k cost openings")[0],
            **totals,
        }


@cache
def screened_points(tables):
    return {row["point_id"]: row for row in tables.sql(SCREENED_POINTS_SQL)}


def route_decisions(tables):
    models = restore_models(tables, two_stage=True)
    screened = screened_points(tables)
    for key, rows in load_keyed_points(tables).items():
        for row in rows:
            if screened[row["point_id"]]["is_candidate"]:
                assignment = models[key].decide(row["point_id"], row["features"])
                route = "feedback" if assignment["role"] == "opened" else "result"
                routed_row = {**row, **assignment, "route": route}
                yield from select_columns(
                    [routed_row], "point_id model_key route center_id features cost"
                )


def merge_assignments(tables):
    screened = screened_points(tables)
    first_stage_rows = [
        {**row, **screened[row["point_id"]]}
        for row in read(tables, "FROM valid_points")
    ]
    rows = [{**row, "stage": 1} for row in first_stage_rows if not row["is_candidate"]]
    rows += [
        {**row, "stage": 2}
        for row in route_decisions(tables)
        if row["route"] == "result"
    ]
    return select_columns(rows, "point_id model_key stage center_id features")


@cache
def lloyd_kmeans(tables):
    vectors = column_values(load_file_points(tables))
    components = component_rows(vectors, brute.seeds(vectors, "leading"))
    return select_columns(components, "cluster_id pos value n_members")


def lloyd_convergence(tables):
    vectors = column_values(load_file_points(tables))
    return brute.lloyd(vectors, brute.seeds(vectors, "spread"), tolerance=10.0)[2]


@cache
def lloyd_kmeans_keyed(tables):
    rows = []
    for key, points in load_keyed_points(tables).items():
        vectors = column_values(points)
        rows += component_rows(vectors, brute.seeds(vectors, "spread"), model_key=key)
    return select_columns(rows, "model_key cluster_id pos value n_members")


def recluster_snapshots(tables):
    for key, rows in snapshots_of_saved_models(tables):
        components = recluster_vectors(column_values(rows, "center"), model_key=key)
        yield from select_columns(
            components, "model_key cluster_id pos value n_members"
        )


def weighted_refine(tables):
    for key, rows in saved_centers(tables).items():
        vectors, weights = column_values(rows, "center"), [
            max(row["weight"] or 1, 1) for row in rows
        ]
        initial_centroids = [
            vectors[i] for i in sorted(range(len(rows)), key=lambda i: -weights[i])[:30]
        ]
        components = component_rows(
            vectors, initial_centroids, weights, weighted=True, model_key=key
        )
        yield from select_columns(components, "model_key cluster_id pos value weight")


def cluster_summarize_refine(tables):
    return recluster_model(file_run(tables, "online")[0])


def label_with_refined_centroids(tables):
    centroids = dict(
        enumerate(centroids_from_components(cluster_summarize_refine(tables)))
    )
    for row in load_file_points(tables):
        distance, cluster_id = brute.nearest(row["features"], centroids)
        yield {
            "line_id": row["line_id"],
            "cluster_id": cluster_id,
            "distance": distance,
        }


def refine_vs_lloyd(tables):
    lloyd_rows = group_by_key(lloyd_kmeans_keyed(tables))
    for key, (model, rows) in keyed_runs(tables).items():
        yield {
            "model_key": key,
            "n_points": len(rows),
            "refined_error": brute.squared_error(
                column_values(rows), centroids_from_components(recluster_model(model))
            ),
            "lloyd_error": brute.squared_error(
                column_values(rows), centroids_from_components(lloyd_rows[key])
            ),
        }


@cache
def stream_recluster(tables):
    rows = []
    for snapshot in read(tables, "FROM snapshots"):
        rows += recluster_vectors(
            snapshot["centers"],
            **select_columns([snapshot], "line_id gauge snapshot_ts")[0],
        )
    return select_columns(
        rows, "line_id gauge snapshot_ts cluster_id pos value n_members"
    )


def recluster_log(tables):
    return select_columns(
        stream_recluster(tables), "line_id cluster_id pos value n_members"
    )


def centroid_drift(tables):
    by_line = group_by_key(recluster_log(tables), "line_id")
    snapshots_sql = "FROM snapshots WHERE gauge IS NOT NULL AND snapshot_ts IS NOT NULL"
    by_gauge = group_by_key(
        read(tables, f"{snapshots_sql} ORDER BY snapshot_ts, line_id"), "gauge"
    )
    for gauge, snapshots in by_gauge.items():
        for previous_id, current_id in pairwise(column_values(snapshots, "line_id")):
            distances = brute.distance_matrix(
                centroids_from_components(by_line[current_id]),
                centroids_from_components(by_line[previous_id]),
            )
            min_distances = distances.min(axis=1)
            drift = {
                "mean_drift": float(min_distances.mean()),
                "max_drift": float(min_distances.max()),
            }
            yield {
                "line_id": current_id,
                "gauge": gauge,
                "previous_line_id": previous_id,
                **drift,
            }


def stream_cluster_vector_files(tables):
    assignments = run(OnlineModel(30), load_file_points(tables, "batch_no, line_id"))
    return select_columns(assignments, "line_id batch_no role center_id distance cost")


def stream_two_stage_kmeans(tables):
    assignments = run_by_delivery(
        OnlineModel(7, math.sqrt), load_file_points(tables, "batch_no, line_id")
    )
    return select_columns(
        assignments, "line_id batch_no n_known stage role center_id distance"
    )


def replay_micro_batches(tables):
    """Yield (key, batch_no, model, assignments) after each micro-batch with points for that key."""
    for key, rows in load_keyed_points(tables, "batch_no, point_id").items():
        model = OnlineModel(30)
        for batch_no, batch in groupby(rows, itemgetter("batch_no")):
            yield key, batch_no, model, run(model, batch)


def stream_online_kmeans(tables):
    for *_, assignments in replay_micro_batches(tables):
        yield from select_columns(
            assignments, "point_id model_key batch_no role center_id distance cost"
        )


def stream_snapshots(tables):
    for key, batch_no, model, _ in replay_micro_batches(tables):
        for rank, i in enumerate(model.heaviest(), start=1):
            center_fields = {
                "center_id": i,
                "center": model.centers[i],
                "weight": model.weights[i],
            }
            yield {
                "batch_no": batch_no,
                "model_key": key,
                "rank": rank,
                **center_fields,
            }


def final_streamed_models(tables):
    return {
        key: (batch_no, model)
        for key, batch_no, model, _ in replay_micro_batches(tables)
    }


def stream_current_centroids(tables):
    for key, (batch_no, model) in final_streamed_models(tables).items():
        components = recluster_model(model, model_key=key, batch_no=batch_no)
        yield from select_columns(
            components, "model_key cluster_id pos value n_members batch_no"
        )


def save_checkpoint(tables):
    for key, (model, _) in keyed_runs(tables).items():
        counters = {"k": 30, "cost": model.cost, "openings": model.openings}
        for i, center in model.centers.items():
            center_fields = {
                "center_id": i,
                "center": center,
                "weight": model.weights[i],
            }
            yield {"model_key": key, **center_fields, **counters}


def stream_after_backfill(tables):
    models = restore_models(tables)
    for key, rows in load_keyed_points(tables, "batch_no, point_id").items():
        rows = [
            {**row, "run": "stream" if row["batch_no"] > 4 else "backfill"}
            for row in rows
        ]
        columns = "point_id model_key batch_no run role center_id distance cost"
        yield from select_columns(run(models[key], rows), columns)


def stream_cluster_events(tables):
    events = tables.sql(f"{EVENT_POINTS_SQL} ORDER BY point_id, features")
    for event_type, rows in group_by_key(events).items():
        rows = [
            {**row, "event_type": event_type, "event_id": row["point_id"]}
            for row in rows
        ]
        columns = "event_type event_id features role center_id distance cost"
        yield from select_columns(run(OnlineModel(30), rows), columns)


def stream_centroid_report(tables):
    model = OnlineModel(30)
    lines = load_file_points(tables, "batch_no, line_id")
    for block_no, (_, batch) in enumerate(
        groupby(lines, itemgetter("batch_no")), start=1
    ):
        run(model, batch)
        yield from select_columns(
            recluster_model(model, block_no=block_no), "block_no cluster_id pos value"
        )
