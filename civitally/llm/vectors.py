"""Shared helpers for embedding operators on DataFrames with ``id`` and ``vector`` columns."""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm.blocks import bounded_sample


def is_valid_vector() -> Column:
    """Check that the vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(all_finite & F.exists("vector", lambda x: x != 0), F.lit(False))


def infer_vector_dtype(df: DataFrame) -> type:
    """Return the narrowest NumPy dtype that holds the components without losing precision."""
    return np.float32 if dict(df.dtypes)["vector"] == "array<float>" else np.float64


def sample_by_length(df: DataFrame, sample_size: int) -> dict[int, np.ndarray]:
    """Sample at most ``sample_size`` vectors and return one matrix per vector length."""
    vectors_by_length = defaultdict(list)
    for vector in bounded_sample(df.select("id", "vector"), sample_size).toArrow()[
        "vector"
    ]:
        vectors_by_length[len(vector)].append(vector.values.to_numpy())
    return {length: np.array(vectors) for length, vectors in vectors_by_length.items()}
