"""Split a backlog into batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of batches a query uses to replay a full table through an incremental job.
REPLAY_BATCHES = 3


def compute_batch_end_ids(df: DataFrame, id_column: str, n_batches: int) -> list[int]:
    """Return the ascending, inclusive end IDs of up to ``n_batches`` roughly equal batches."""
    fractions = [batch / n_batches for batch in range(1, n_batches + 1)]
    quantiles, max_id = df.agg(
        F.percentile_approx(id_column, fractions), F.max(id_column)
    ).first()
    # Quantiles are computed as doubles, so rounding can push very large IDs above the maximum.
    return (
        []
        if max_id is None
        else sorted({max_id, *(min(end_id, max_id) for end_id in quantiles)})
    )
