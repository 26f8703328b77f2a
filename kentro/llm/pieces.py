"""Reproducible sampling and lossless decoding of SentencePiece segmentations.

Both operate row by row, without a shuffle. The model is loaded once and serialized with the job.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import apply_arrow_kernel, valid_utf8_text
from kentro.llm.documents import with_fields
from kentro.llm.lattice import Lattice
from kentro.plans.sizing import ensure_parallelism


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    smoothing: float = 0.5,
    seed: int = 0,
    decode: bool = False,
) -> DataFrame:
    """Add ``piece_ids``: a segmentation of each text, sampled from all that the model allows.

    Each segmentation is weighted by its unigram probability to the power of ``smoothing``: 0 samples
    uniformly, and a large value nearly always gives the most likely one. Sampling is deterministic
    given ``doc_id``, the text and ``seed``, so use a different seed for each epoch. Texts are not
    normalized. If ``decode`` is true, the same pass also adds the decoded text as ``decoded``.

    A null or empty text has no pieces. A null id is treated like any other key, and rows with the
    same id and text get the same pieces. In runs without a space, a piece boundary is forced at
    least every 2,048 bytes.
    """
    lattice = Lattice.of(Path(model_file).read_bytes())

    def kernel(texts: pa.Array, seeds: pa.Array) -> dict:
        ids = lattice.sample(texts, seeds.to_numpy(), smoothing)
        return {
            "piece_ids": ids,
            **({"decoded": lattice.decode(ids)} if decode else {}),
        }

    schema = "piece_ids array<int>" + (", decoded binary" if decode else "")
    row_seed = F.xxhash64(F.lit(seed), "doc_id")
    sampled = apply_arrow_kernel(
        kernel, schema, valid_utf8_text(), row_seed, most_bytes=2 << 20
    )
    encoded = with_fields(ensure_parallelism(docs), sampled)
    return _with_decoded_string(encoded) if decode else encoded


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``decoded`` text column, for any segmentation.

    A null or empty array decodes to an empty string. Control, null and unknown ids are skipped, and
    byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    lattice = Lattice.of(Path(model_file).read_bytes())
    ids = F.coalesce(
        F.col("piece_ids").cast("array<int>"), F.array().cast("array<int>")
    )
    decoded = apply_arrow_kernel(
        lambda batch: {"decoded": lattice.decode(batch)}, "decoded binary", ids
    )
    return _with_decoded_string(with_fields(df, decoded))


def _with_decoded_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))
