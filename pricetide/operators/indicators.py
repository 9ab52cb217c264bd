"""Trend indicators over ordered series: SMA, Wilder RSI, next-bar label, splits.

Frames count rows, not time: bars are ordered by their order column and a
missing hour is simply skipped over.

Scale design.  A series is never forced into one window partition.  Rows are
numbered per series from small per-block counts (blocks of the order key), then
cut into chunks of ``CHUNK_ROWS`` consecutive positions.  Each chunk is one
window partition that also receives a halo: the 29 rows before it (for the
30-bar average and the previous close) and the first row after it (for the
label).  Wilder's RSI is a linear recurrence, so each chunk computes it from a
zero start with running sums, and the true value is restored by adding the
carried state of earlier chunks, which is itself folded from a tiny
one-row-per-chunk table.  Work per task is bounded by the chunk size whatever
the length of the longest series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialise

RSI_PERIOD = 14
SHORT_SMA = 10
LONG_SMA = 30
WARMUP = LONG_SMA - 1  # first 0-based row with every feature defined
FLAT_EPSILON = 1e-8  # G + L below this gives RSI 0

CHUNK_ROWS = 2048
_DECAY = (RSI_PERIOD - 1) / RSI_PERIOD


def _carry_chunks(chunk_rows: int) -> int:
    """How many earlier chunks still reach a row: beyond, (DECAY ** chunk_rows) ** m underflows."""
    return int(math.ceil(745.0 / (chunk_rows * -math.log(_DECAY)))) + 1

FEATURE_ORDER = ["SMA_10", "SMA_30", "RSI", "open", "high", "low", "close", "volume"]


def number_series(df: DataFrame, by: Sequence[str], order: str, block: Column) -> DataFrame:
    """Add ``_pos`` (0-based row number in its series by ``order``) and ``_n`` (series length).

    ``block`` groups nearby order values (e.g. 2048-hour spans of hourly bars);
    a window numbers rows inside each (series, block), and per-block offsets
    come from a small counts table, so no single task sees a whole series.
    ``order`` must be unique within a series; rows with a NULL series key are
    not part of any series and are left out.
    """
    by = list(by)
    keyed = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in by)) if by else df
    in_block = Window.partitionBy(*by, "_blk").orderBy(order)
    # One shuffle: number rows inside each (series, block).  Block sizes come
    # from that same output, so its exchange is reused rather than recomputed.
    ranked = keyed.withColumn("_blk", block).withColumn("_rn", F.row_number().over(in_block))
    counts = ranked.groupBy(*by, "_blk").agg(F.max("_rn").alias("_cnt"))
    series = Window.partitionBy(*by)
    before = series.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by,
        "_blk",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(series).alias("_n"),
    )
    numbered = ranked.join(offsets, [*by, "_blk"], "left")
    return numbered.withColumn("_pos", F.col("_off") + F.col("_rn") - 1).drop("_off", "_blk", "_rn")


def _with_halo(numbered: DataFrame) -> DataFrame:
    """Assign rows to chunks and copy the chunk-boundary rows their neighbours need."""
    pos = F.col("_pos")
    chunk = F.floor(pos / CHUNK_ROWS)
    offset = pos - chunk * CHUNK_ROWS
    homes = F.array(
        F.struct(chunk.alias("_chunk"), F.lit(True).alias("_own")),
        F.when(offset >= CHUNK_ROWS - WARMUP, F.struct((chunk + 1).alias("_chunk"), F.lit(False).alias("_own"))),
        F.when((offset == 0) & (pos > 0), F.struct((chunk - 1).alias("_chunk"), F.lit(False).alias("_own"))),
    )
    return numbered.withColumn("_home", F.explode(F.filter(homes, lambda h: h.isNotNull()))).select(
        "*", "_home._chunk", "_home._own"
    ).drop("_home")


def compute_indicators(numbered: DataFrame, by: Sequence[str], price: str = "close") -> DataFrame:
    """SMA_10, SMA_30, RSI and target for every row of numbered series.

    Input needs ``_pos`` from :func:`number_series`.  Output keeps every input
    row (warm-up rows have NULL indicators) with the four new columns.
    """
    by = list(by)
    a = _DECAY
    halo = _with_halo(numbered)
    w = Window.partitionBy(*by, "_chunk").orderBy("_pos")
    pos = F.col("_pos")
    base = F.col("_chunk") * CHUNK_ROWS
    p = F.col(price)

    prev = F.lag(p, 1).over(w)
    nxt = F.lead(p, 1).over(w)

    def sma(n: int) -> Column:
        return F.when(pos >= n - 1, F.avg(p).over(w.rowsBetween(1 - n, 0)))

    stepped = halo.select(
        "*",
        sma(SHORT_SMA).alias("SMA_10"),
        sma(LONG_SMA).alias("SMA_30"),
        F.when(nxt.isNull(), F.lit(0)).otherwise((nxt > p).cast("int")).alias("target"),
        F.when(F.col("_own") & (pos >= 1), F.greatest(p - prev, F.lit(0.0))).alias("_gain"),
        F.when(F.col("_own") & (pos >= 1), F.greatest(prev - p, F.lit(0.0))).alias("_loss"),
    )
    # Seed: gains 1..14 all enter at row 14; later gains enter at their own row.
    # Within a chunk: local(i) = a^(i-base) * sum_k a^-(max(k,14)-base) * gain_k / 14.
    enter = F.greatest(pos, F.lit(RSI_PERIOD)) - base
    scale = F.pow(F.lit(a), -enter.cast("double")) / RSI_PERIOD
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    grow = F.pow(F.lit(a), (pos - base).cast("double"))
    local = stepped.select(
        "*",
        (grow * F.sum(F.coalesce(F.col("_gain") * scale, F.lit(0.0))).over(running)).alias("_g"),
        (grow * F.sum(F.coalesce(F.col("_loss") * scale, F.lit(0.0))).over(running)).alias("_l"),
    ).where("_own")

    # Carry: state at the end of each (full) chunk, folded forward over later chunks.
    ends = local.groupBy(*by, "_chunk").agg(
        F.max_by(F.struct("_g", "_l"), "_pos").alias("_end")
    )
    hops = F.explode(F.sequence(F.lit(1), F.lit(_carry_chunks(CHUNK_ROWS)))).alias("_hop")
    carry = (
        ends.select(*by, "_chunk", "_end", hops)
        .select(
            *by,
            (F.col("_chunk") + F.col("_hop")).alias("_chunk"),
            (F.pow(F.lit(a), (F.col("_hop") - 1) * CHUNK_ROWS) * F.col("_end._g")).alias("_kg"),
            (F.pow(F.lit(a), (F.col("_hop") - 1) * CHUNK_ROWS) * F.col("_end._l")).alias("_kl"),
        )
        .groupBy(*by, "_chunk")
        .agg(F.sum("_kg").alias("_kg"), F.sum("_kl").alias("_kl"))
    )
    joined = local.join(carry, [*by, "_chunk"], "left")
    since = F.pow(F.lit(a), (pos - base + 1).cast("double"))
    g = F.col("_g") + F.coalesce(F.col("_kg"), F.lit(0.0)) * since
    l_ = F.col("_l") + F.coalesce(F.col("_kl"), F.lit(0.0)) * since
    rsi = F.when(
        pos >= RSI_PERIOD,
        F.when(g + l_ < FLAT_EPSILON, F.lit(0.0)).otherwise(F.lit(100.0) * g / (g + l_)),
    )
    return joined.withColumn("RSI", rsi).drop(
        "_chunk", "_own", "_gain", "_loss", "_g", "_l", "_kg", "_kl"
    )


def hourly_block(order: str, hours: int = CHUNK_ROWS) -> Column:
    """Block of ``hours`` consecutive UTC hours, for numbering hourly bars."""
    return F.floor(F.unix_micros(F.col(order)) / (3_600_000_000 * hours))


def indicator_table(bars: DataFrame, by: Sequence[str] = ("symbol",), order: str = "open_time",
                    block: Column | None = None) -> DataFrame:
    """Every bar with ``_pos``, ``_n`` and the four indicator columns.

    Numbering and the RSI carry each read their input twice, and Catalyst
    prunes those branches differently, so their exchanges are not shared.  The
    bars and the numbered bars are therefore checkpointed (in the session's
    shared checkpoint folder): each branch rereads a small table instead of
    recomputing it from trades or downloads.
    """
    block = hourly_block(order) if block is None else block
    numbered = materialise(number_series(materialise(bars), by, order, block))
    return compute_indicators(numbered, by)


def trend_features(bars: DataFrame, by: Sequence[str] = ("symbol",), order: str = "open_time",
                   label: bool = True, block: Column | None = None) -> DataFrame:
    """Bars with SMA_10, SMA_30, RSI (and target) from the 30th bar of each series on.

    A series of N bars yields max(N - 29, 0) rows; the last bar's target is 0.
    """
    table = indicator_table(bars, by, order, block).where(F.col("_pos") >= WARMUP)
    cols = [*by, order, "open", "high", "low", "close", "volume", "SMA_10", "SMA_30", "RSI"]
    if label:
        cols.append("target")
    return table.select(*cols)


def chronological_split(bars: DataFrame, test_size: float = 0.2, by: Sequence[str] = ("symbol",),
                        order: str = "open_time") -> DataFrame:
    """Feature rows with ``split``: per series the last ceil(test_size * n) rows are test."""
    table = indicator_table(bars, by, order).where(F.col("_pos") >= WARMUP)
    n = F.col("_n") - WARMUP
    rank = F.col("_pos") - WARMUP
    n_test = F.ceil(F.lit(test_size) * n)
    split = F.when(rank >= n - n_test, F.lit("test")).otherwise(F.lit("train"))
    cols = [*by, order, "open", "high", "low", "close", "volume", "SMA_10", "SMA_30", "RSI", "target"]
    return table.select(*cols, split.alias("split"))


def assemble_features(features: DataFrame, keys: Sequence[str] = ("symbol", "open_time")) -> DataFrame:
    """Feature rows as an array of eight doubles in the fixed training order, plus the label."""
    return features.select(
        *keys,
        F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER]).alias("features"),
        F.col("target").alias("label"),
    )


def series_gaps(bars: DataFrame, by: Sequence[str] = ("symbol",), order: str = "open_time",
                step_hours: int = 1, block: Column | None = None) -> DataFrame:
    """Runs of missing steps between consecutive bars of each series (e.g. exchange outages).

    The previous bar of each row is found by an equi-join on (series, position
    - 1) over the numbered bars, so no series is gathered into one task.
    """
    by = list(by)
    block = hourly_block(order) if block is None else block
    numbered = materialise(number_series(bars.select(*by, order), by, order, block))
    prev = numbered.select(*by, (F.col("_pos") + 1).alias("_pos"), F.col(order).alias("_prev"))
    step = F.lit(step_hours * 3_600_000_000)
    joined = numbered.join(prev, [*by, "_pos"])
    missing = ((F.unix_micros(order) - F.unix_micros("_prev")) / step).cast("bigint") - 1
    return joined.where(missing > 0).select(
        *by,
        F.timestamp_micros(F.unix_micros("_prev") + step).alias("gap_start"),
        F.timestamp_micros(F.unix_micros(order) - step).alias("gap_end"),
        missing.alias("missing_bars"),
    )
