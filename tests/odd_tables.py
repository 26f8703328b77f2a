"""Small test tables of edge-case rows. All data is synthetic, including the malformed text."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
VECTOR_TYPE = pa.list_(pa.float64())
COLUMN_TYPES = {
    "features": VECTOR_TYPE,
    "center": VECTOR_TYPE,
    "origin": VECTOR_TYPE,
    "embedding": pa.list_(pa.float32()),
    "batch_no": pa.int32(),
    "k": pa.int32(),
}

EDGE_CASE_LINES = [
    *(
        "1,2,,",
        " 1.5 ,\t-2e3 ",
        "+5.,.5",
        "7",
        "007,1E-2",
        "-0,0",
        ",".join(["3"] * 120),
    ),
    *(
        None,
        "",
        " \t",
        ",,",
        "1,,2",
        ",1",
        "1,2, ",
        "x,y",
        "NaN,1",
        "1,Infinity",
        "1e999",
    ),
    *(
        '"1","2"',
        "1;2",
        "1 2",
        "1d,2",
        "0x10",
        "1_0",
        "４２",
        "1, 2",
        "1,2\n",
        "1e",
        ".",
        "-",
    ),
]

EDGE_CASE_MESSAGES = [
    "a.kms: [[1.0, 2.0], [3.0, 4.0]] [5, 9]",
    "a.kms: [[1.0, 2.0], [1.0, 2.0], [-0.0, 8.0], [6.]]",
    "a.kms: [[ 0.0 , 8 ] ,[.5,1e2,3]] [1, 2] and [[9]]",
    "A.kms: [[1.0]] [5, 9]",
    "a.kms: [[1.0], [2.0]] [5, 9",
    "a.kms: [[1.0], [2.0]] [5, 9.5]",
    "a.kms: [[1.0]] [99999999999999999999]",
    ": [[4.0]]  [1]",
    "no gauge [[4.0]] [1]",
    "a - b: c: [[4.0]]",
    *(
        "a.kms: [[1.0, 2.0], [6.",
        "a.kms: [[NaN, 1.0]]",
        "a.kms: [[1e999]]",
        "a.kms: [[1.0], []]",
    ),
    *(
        "a.kms: [[1.0,]]",
        "a.kms: [[[1.0]]]",
        "a.kms: [[left]] [[1.0]]",
        "a.kms: [] []",
        "used: 10",
    ),
]

EDGE_CASE_PROPS = [
    *('{"k": -1.5e2}', ' {"a": {"k": 1}, "k": 0} ', '{"k": 12345678901234567890}'),
    *(
        None,
        "",
        "{}",
        '{"k": "5"}',
        '{"k": null}',
        '{"k": true}',
        '{"k": [1]}',
        '{"K": 1}',
    ),
    *(
        '{"a": {"k": 1}}',
        '[{"k": 1}]',
        '{"k": 1',
        '{"k": 1} x',
        "{'k': 1}",
        '{"k": NaN}',
        "7",
    ),
    *('{"k": 1e999}', '{"k": "NaN"}', '{"k": 1}}'),
]

TEXTS = [
    None,
    "",
    "?!",
    "Été à Köln, x_1",
    "To be,  or not\tTO BE",
    "İstanbul at 5K",
    "日本 go",
]


def _write_table(output_dir, name, columns, rows):
    arrays = {
        c: pa.array(v, COLUMN_TYPES.get(c)) for c, v in zip(columns.split(), zip(*rows))
    }
    pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")


def _near(rng, *means, spread=40):
    return [float(round(rng.gauss(mean, spread))) for mean in means]


def _sample_cluster_point(rng):
    return _near(rng, rng.choice([0, 300, 900]), rng.choice([-500, 500]))


def _make_vectors_by_model(rng):
    ragged = [_near(rng, 5, 5, 5)[: rng.randint(1, 3)] for _ in range(90)]
    ragged[20] = ragged[70] = [0.25] * 150
    return {
        0: [_sample_cluster_point(rng) for _ in range(500)]
        + [_near(rng, 9 * i, 3000) for i in range(300)],
        1: ragged,
        2: [[7.0, 7.0]] * 60,
        3: [[1.0]] * 25 + [_near(rng, 0, spread=4) for _ in range(70)],
        -4: [[rng.randint(-64, 64) / 65536 for _ in range(20)] for _ in range(70)],
        5: [[1e7, -2.0]],
        6: [_near(rng, 2e7, 0, spread=1e6) for _ in range(40)],
        7: [[0.0, 1.0], [-0.0, 1.0, 0.0], [0.0, 1.0]],
        2**40: [_sample_cluster_point(rng) for _ in range(55)]
        + [None, [], [1.0, None], [NAN], [1.0, -INF]],
        9: [[INF, 1.0], None],
        None: [[1.0, 2.0], None],
    }


def _make_points(rng):
    vectors_by_model = _make_vectors_by_model(rng)
    keys = [key for key, vectors in vectors_by_model.items() for _ in vectors]
    rng.shuffle(keys)
    rows = []
    for i, key in enumerate(keys):
        batch_idx = min(3 * i // len(keys) + (rng.random() < 0.05), 2)
        sent_at = datetime(2025, 1, 1) if i % 9 else None
        rows.append(
            (
                7 * i - 20,
                key,
                vectors_by_model[key].pop(0),
                (0, 2, 10)[batch_idx],
                sent_at,
            )
        )
    hot_key_row = next(row for row in rows if row[1] == 7)
    rows += rng.sample(rows, 30) + [hot_key_row] * 600
    rng.shuffle(rows)
    return rows


def _make_saved_centers(rng):
    centers_by_model = {
        0: [_sample_cluster_point(rng) for _ in range(60)],
        1: [[5.0], [5.0, 0.0], [NAN], [], [2.0] * 40, [9.0, None]],
        2: [[7.0, 7.0]] * 30,
        3: [[1.0]] * 8 + [_near(rng, 0) for _ in range(37)],
        6: [_near(rng, 2e7, 0, spread=1e6) for _ in range(29)],
        7: [[INF]],
        2**40: [_sample_cluster_point(rng) for _ in range(5)],
        77: [_sample_cluster_point(rng) for _ in range(300)],
        78: [[1.0, 1.0]],
    }
    weights = [None, 0, 1, 1, 5, 5, 12, 2**33]
    return [
        (key, (i + 1) * (3 if key == 6 else 1), vector, rng.choice(weights))
        for key, centers in centers_by_model.items()
        for i, vector in enumerate(centers)
    ]


def _make_center_feed(rng):
    rows = [
        (
            opened_at,
            rng.choice([0, 0, 0, 1, 5, -4, 79]),
            rng.choice([1, 2, 61, 62]),
            [NAN] if opened_at % 11 == 0 else _sample_cluster_point(rng),
            rng.choice([0.0, 900.0, 5e4, 5e5]),
            rng.choice([0, 1, 2, 10, 11]),
        )
        for opened_at in range(-20, 8000, 7 * 23)
    ]
    return rows + rows[:4]


def _make_vector_lines(rng):
    lines = (
        [",".join(map(str, _sample_cluster_point(rng))) for _ in range(600)]
        + ["5,5"] * 300
        + EDGE_CASE_LINES
    )
    rng.shuffle(lines)
    lines += [f"{40 * step},2000" for step in range(120)]
    files = [("b.csv", 1)] * 5 + [
        ("_ä +%20/x.gz", 3),
        ("B.csv", 2),
        ("", 2),
        ("a.csv", 3),
    ]
    return [
        (3 * i + 2**35 * (i > 700), file_name, line, batch_no)
        for i, line in enumerate(lines)
        for file_name, batch_no in [files[i * len(files) // len(lines)]]
    ] + [(-5, "first.csv", "1,1", 0), (-4, "headers.csv", "east,north", 4)]


def _make_report_log(rng):
    def make_snapshot_message():
        centers = [
            _near(rng, 0, 0, spread=3) for _ in range(rng.choice([1, 5, 31, 50]))
        ]
        return f"hot gauge: {centers} {sorted(rng.randint(1, 99) for _ in centers)}"

    messages = [make_snapshot_message() for _ in range(40)] + EDGE_CASE_MESSAGES
    lines = [
        f"2025-03-30 02:30:{rng.randint(0, 20):02d},250 INFO  log - {m}"
        for m in messages
    ]
    lines += [
        None,
        "",
        "[[1.0]] [3]",
        "2025-02-30 00:00:00,000 INFO log - a.kms: [[2.0]]",
    ]
    rows = [(i, f"worker-{i % 3}.log", line) for i, line in enumerate(lines)]
    return rows + rows[:3] + [rows[41]] * 30


def _make_events(rng):
    event_types = ["view"] * 6 + ["View", " view", "click"]
    rows = [
        (
            i // 2,
            rng.choice(event_types),
            rng.randint(0, 9999) / 100,
            f'{{"k": {rng.randint(0, 99)}}}',
        )
        for i in range(500)
    ]
    rows += [(900 + i, "click", 1.0, props) for i, props in enumerate(EDGE_CASE_PROPS)]
    rows += [(1, None, 1.0, '{"k": 1}'), (2, "view", None, '{"k": 1}')]
    rows += [(3, "view", NAN, '{"k": 1}')]
    return rows + [(100, "view", 500.0, '{"k": 500}')] * 300


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    _write_table(
        output_dir,
        "points",
        "point_id model_key features batch_no sent_at",
        _make_points(rng),
    )
    _write_table(
        output_dir,
        "saved_centers",
        "model_key center_id center weight",
        _make_saved_centers(rng),
    )
    saved_models = [
        *(
            (0, 30, 4000.0, 29),
            (1, 3, None, 0),
            (2, 16, 0.0, 3),
            (6, 16, NAN, 2),
            (7, 20, 5.0, 1),
        ),
        *(
            (2**40, 100, 50.0, 400),
            (-4, 20, 9.0, 0),
            (77, 50, 1.0, -1),
            (80, 3, -1.0, 0),
        ),
    ]
    _write_table(output_dir, "saved_models", "model_key k cost openings", saved_models)
    feed_columns = "opened_at model_key center_id center cost batch_no"
    _write_table(output_dir, "center_feed", feed_columns, _make_center_feed(rng))
    calibrations = [
        *((0, [1.0, 2.0], -2.0), (1, [0.5] * 5, 0.0), (2, [], NAN), (3, None, None)),
        *((6, [NAN, 1.0], INF), (7, [1.0, None], 0.5), (99, [1.0], 1.0)),
    ]
    _write_table(output_dir, "calibrations", "model_key origin gain", calibrations)
    _write_table(
        output_dir,
        "vector_lines",
        "line_id file_name line batch_no",
        _make_vector_lines(rng),
    )
    _write_table(
        output_dir, "report_log", "line_id file_name line", _make_report_log(rng)
    )
    _write_table(
        output_dir, "events", "event_id event_type value props", _make_events(rng)
    )

    texts = TEXTS * 3 + ["again " * 3000]
    _write_table(output_dir, "documents", "doc_id text", enumerate(texts))
    text_lines = [(0, datetime(2025, 1, 1 + i), text) for i, text in enumerate(texts)]
    _write_table(
        output_dir, "text_lines", "sender_id sent_at line", text_lines + text_lines[:5]
    )

    embeddings = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(160)]
    embeddings += [
        embeddings[3],
        embeddings[3],
        embeddings[8][:20],
        None,
        [],
        [NAN] * 24,
    ]
    _write_table(output_dir, "embeddings", "vec_id embedding", enumerate(embeddings))
    line_items = [
        (float(rng.randint(1, 50)), rng.uniform(900, 9e4), 0.05, 0.02)
        for _ in range(400)
    ]
    line_items += [line_items[0]] * 200 + [(None, 1.0, 0.0, 0.0), (1.0, NAN, 0.0, 0.0)]
    _write_table(
        output_dir,
        "lineitem",
        "l_quantity l_extendedprice l_discount l_tax",
        line_items,
    )
