"""The left outer equi-join that attaches results to targeting records.

Joining on a customer key meets heavy hitters: a shared guest account can
hold a large share of one side. A plain shuffle join sends every row of a key
to one task. ``left_join`` estimates such keys from a sample and salts them:
the rows of the heavy side are scattered over several salt values and the
rows of the light side are copied to each, so a hot key is spread over
several tasks. Other keys take salt 0. Everything runs as one join over one
scan of each input; the sample (one extra pass over the key columns only)
decides how a key is spread, never whether it matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promolens.operators.transform import TASK_ROWS, deal_out

_KEY = "_hot_key"
_SALTS = "_hot_salts"
_SPLIT_LEFT = "_hot_split_left"
_SALT = "_salt"
_COPY = "_copied"
_MATCH = "_matched"


def hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
             hot_key_rows: int, sample_fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keys estimated to have at least ``hot_key_rows`` rows on either side.

    One row per key: the number of salts to spread it over and whether the
    left side is the heavier one (the side that is split). With
    ``hot_key_rows`` at a partition's fair share of the rows, there are about
    as many such keys as partitions at most, so the table is safe to broadcast.
    """
    min_sampled = max(1, int(hot_key_rows * sample_fraction))
    keys = (left.select(F.col(left_key).alias(_KEY), F.lit(1).alias("_ls"), F.lit(0).alias("_rs"))
            .unionByName(right.select(F.col(right_key).alias(_KEY), F.lit(0).alias("_ls"),
                                      F.lit(1).alias("_rs")))
            .where(F.col(_KEY).isNotNull()))
    if sample_fraction < 1.0:
        keys = keys.sample(fraction=sample_fraction, seed=seed)
    # One pre-aggregated shuffle of sampled keys, tagged by side.
    counts = (keys.groupBy(_KEY).agg(F.sum("_ls").alias("_ls"), F.sum("_rs").alias("_rs"))
              .where(F.greatest("_ls", "_rs") >= min_sampled))
    est_left = F.col("_ls") / F.lit(sample_fraction)
    est_right = F.col("_rs") / F.lit(sample_fraction)
    heaviest = F.greatest(est_left, est_right)
    return counts.select(F.col(_KEY),
                         F.greatest(F.lit(1), F.ceil(heaviest / F.lit(hot_key_rows))).cast("int").alias(_SALTS),
                         (est_left >= est_right).alias(_SPLIT_LEFT))


def fair_share(rows: int, partitions: int) -> int:
    """The rows that each shuffle partition gets when keys spread evenly, at most ``TASK_ROWS``."""
    return max(1, min(TASK_ROWS, rows // partitions))


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              hot_key_rows: int | None = 0, sample_fraction: float | None = None,
              seed: int = 17, part: str | None = None, matched_only: bool = False) -> DataFrame:
    """Left outer join on ``left[left_key] == right[right_key]``, dropping the right key.

    Unmatched left rows get nulls, right rows without a match vanish, and a
    key repeated on both sides gives every pair. A key with ``hot_key_rows``
    rows is salted, one salt per so many rows; 0 stands for a shuffle
    partition's fair share of all rows, so no task gets much more than that at
    any size. ``None`` plans a plain join and leaves skew to adaptive execution.
    The keys' sample is large enough to find about 50 rows of each such key.

    With ``part``, a column of that name tells the parts of a salted key apart.
    Equal rows have equal parts, so grouping by all columns finds the groups that
    it finds without ``part``, and does so in the tasks of the join, without
    shuffling the joined rows. ``matched_only`` leaves out left rows without a match.
    """
    how = "inner" if matched_only else "left"
    right_cols = [c for c in right.columns if c != right_key]
    out_cols = list(left.columns) + right_cols
    rows = 0 if hot_key_rows is None or hot_key_rows else left.count() + right.count()

    def plain() -> DataFrame:
        lf, rt = deal_out(left, rows, left_key), deal_out(right, rows, right_key)
        return lf.join(rt, lf[left_key] == rt[right_key], how).select(
            *[lf[c] for c in left.columns], *[rt[c] for c in right_cols],
            *([F.lit(0).alias(part)] if part else []))

    if hot_key_rows is None:
        return plain()

    clash = (set(left.columns) & set(right.columns)) | ({_KEY, _SALT + "_l", _SALT + "_r"}
                                                         & (set(left.columns) | set(right.columns)))
    if clash:
        raise ValueError(f"left and right share column names: {sorted(clash)}")

    hot_key_rows = hot_key_rows or fair_share(rows, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if sample_fraction is None:
        sample_fraction = min(1.0, max(0.001, 50 / hot_key_rows))
    # The hot-key table is about as long as there are partitions: it is gathered
    # once, so both sides of the join use the same small table, and a join
    # without hot keys is planned as a plain one.
    found = hot_keys(left, right, left_key, right_key, hot_key_rows,
                     sample_fraction, seed).collect()
    if not found:
        return plain()
    hot = F.broadcast(left.sparkSession.createDataFrame(
        found, f"{_KEY} {dict(left.dtypes)[left_key]}, {_SALTS} int, {_SPLIT_LEFT} boolean"))
    is_hot = F.col(_KEY).isNotNull()
    split_left = is_hot & F.col(_SPLIT_LEFT)
    split_right = is_hot & ~F.col(_SPLIT_LEFT)
    every_salt = F.sequence(F.lit(0), F.col(_SALTS) - 1)
    salt_zero = F.array(F.lit(0))

    def one_salt(side: DataFrame) -> Column:
        # From the row itself, so that a task repeated after a lost executor
        # draws the same salts. Maps have no hash.
        row = [F.col(f"`{c}`") for c, kind in side.dtypes if "map<" not in kind]
        return F.array(F.pmod(F.xxhash64(*row), F.col(_SALTS)).cast("int"))

    # The heavy side of a hot key draws one salt per row; the light side is
    # copied to every salt. The hot-key table derives from both inputs, so
    # columns are referred to by their (distinct) names.
    lf = (left.join(hot, F.col(left_key) == F.col(_KEY), "left")
          .select(*left.columns,
                  F.explode(F.when(split_left, one_salt(left)).when(split_right, every_salt)
                            .otherwise(salt_zero)).alias(_SALT + "_l"),
                  F.coalesce(split_right, F.lit(False)).alias(_COPY)))
    rt = (right.join(hot, F.col(right_key) == F.col(_KEY), "left")
          .select(*right.columns,
                  F.explode(F.when(split_left, every_salt).when(split_right, one_salt(right))
                            .otherwise(salt_zero)).alias(_SALT + "_r"),
                  F.lit(True).alias(_MATCH)))

    lf, rt = deal_out(lf, rows, left_key, _SALT + "_l"), deal_out(rt, rows, right_key, _SALT + "_r")
    joined = lf.join(rt, (F.col(left_key) == F.col(right_key))
                     & (F.col(_SALT + "_l") == F.col(_SALT + "_r")), how)
    # A copied left row meets only the right rows that drew its salt. The key
    # is present on the right, so each left row matches under some salt; the
    # unmatched copies are surplus and are removed.
    kept = joined.where(~(F.col(_COPY) & F.col(_MATCH).isNull()))
    return kept.select(*out_cols, *([F.col(_SALT + "_l").alias(part)] if part else []))
