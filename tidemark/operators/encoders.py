"""Text encoders producing fixed-dimension unit vectors.

The default is feature hashing of lower-cased word tokens (Weinberger et al.,
ICML 2009) with Spark ML's ``HashingTF``: it runs in the JVM, needs no model
files, and gives equal vectors for equal texts whatever the batching.  It is
lexical, not semantic: texts sharing words score high, paraphrases do not.  A
real sentence encoder can be plugged in with ``encode_with``; it is loaded once
per Python worker and fed Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


DIMENSION = 384
ENCODE_BATCH = 64
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def word_tokens(text: F.Column) -> F.Column:
    """Lower-cased runs of letters and digits (any script); a text without any is one token itself."""
    found = F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != "")
    return F.when(F.size(found) > 0, found).otherwise(F.array(text))


def hashed_embedding(df: DataFrame, text_col: str, out_col: str = "values",
                     dim: int = DIMENSION) -> DataFrame:
    """Add ``out_col``: the unit-length hashed term-count vector of ``text_col``."""
    tokens = df.withColumn("_tokens", word_tokens(F.coalesce(F.col(text_col), F.lit(""))))
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(tokens)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(hashed)
    return (unit.withColumn(out_col, vector_to_array(F.col("_unit"), "float32"))
            .drop("_tokens", "_tf", "_unit"))


def encode_with(df: DataFrame, text_col: str, make_encoder: Callable[[], Callable],
                out_col: str = "values", batch_size: int = ENCODE_BATCH) -> DataFrame:
    """Add ``out_col`` using a caller's encoder.

    ``make_encoder()`` is called once per Python worker task and returns
    ``encode(texts: list[str]) -> ndarray (n, dim)``; texts are passed in
    batches of ``batch_size`` and the vectors are scaled to unit length.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = make_encoder()
        for texts in batches:
            parts = [np.asarray(encode(texts.iloc[i:i + batch_size].fillna("").tolist()),
                                dtype=np.float64)
                     for i in range(0, len(texts), batch_size)]
            vecs = np.vstack(parts) if parts else np.empty((0, 0))
            norms = np.linalg.norm(vecs, axis=1, keepdims=True)
            vecs = np.divide(vecs, norms, out=np.zeros_like(vecs), where=norms > 0)
            yield pd.Series(list(vecs.astype(np.float32)))

    udf = F.pandas_udf(run, T.ArrayType(T.FloatType()))
    return df.withColumn(out_col, udf(F.col(text_col)))
