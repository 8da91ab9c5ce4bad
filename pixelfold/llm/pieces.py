"""Encode and decode texts with a SentencePiece model, map-side and without a shuffle."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.batches import (
    SLICE_BYTES,
    WorkerCache,
    make_struct_udf,
    sanitized_text,
    with_struct_fields,
)
from pixelfold.llm.lists import RaggedArray
from pixelfold.llm.tokens import read_vocabulary
from pixelfold.llm.transducer import SentencePieceModel, PieceTransducer, parse_model


def load_sentencepiece_model(spark: SparkSession, path: str) -> WorkerCache:
    """Load a ``.model`` file. Each worker compiles it into a transducer once."""
    model = parse_model(read_vocabulary(spark, path))
    return WorkerCache(
        spark, lambda fields: PieceTransducer(SentencePieceModel(**fields)), vars(model)
    )


def encode_pieces(
    docs: DataFrame, model: WorkerCache, *, verify: bool = False
) -> DataFrame:
    """Tokenize each row, adding ``ids`` (ARRAY<INT>) and ``n_pieces``. Null or empty texts produce no pieces.

    With ``verify``, also add ``lossless``, which indicates whether the text survives an encode/decode round trip. It
    does unless the model's normaliser changes the text, or the text contains U+2581, which the format cannot
    distinguish from a space.

    Ties between shortest paths go to the path with the longest final piece. Duplicate rows are encoded independently,
    and empty input produces empty output. Long texts, with or without spaces, are processed in windows, which does not
    change the resulting ids. Apart from the ids and a few copies of the text, this uses at most five bytes per
    character.
    """

    def encode(texts):
        ids = model.get().encode(texts)
        return [
            ids.to_array(),
            ids.sizes,
            *([pc.equal(model.get().decode(ids), texts)] if verify else []),
        ]

    output_ddl = "ids ARRAY<INT>, n_pieces BIGINT" + ", lossless BOOLEAN" * verify
    return with_struct_fields(
        docs, make_struct_udf(encode, output_ddl, SLICE_BYTES // 2)(sanitized_text())
    )


def decode_pieces(df: DataFrame, model: WorkerCache) -> DataFrame:
    """Decode each row's ``ids`` (an array or packed binary) into a ``text`` column.

    A null ``ids`` value and control ids produce no text. Null or out-of-range elements decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD.
    """

    def decode(ids):
        return [model.get().decode(RaggedArray.from_arrow(ids, np.int32))]

    return with_struct_fields(df, make_struct_udf(decode, "text STRING")(F.col("ids")))
