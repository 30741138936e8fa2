"""Per-entity ordered windows that stay balanced when one entity is huge.

A window partitioned by the entity key sends all rows of an entity to one
task.  In these tables one key (readings not linked to any patient) can
hold a large share of all rows, so every ordered operator goes through
this module:

* A sample of the key columns finds *hot* entities, those with more rows
  than ``wardwatch.hotEntityRows`` (session conf), and one aggregation over
  the candidates' rows gives their parameters.  Their number is bounded by
  rows / threshold, so the parameters can be broadcast.
* Rows of a hot entity are cut into *chunks*: contiguous ranges of the
  (time, tiebreak) order of roughly ``wardwatch.chunkRows`` rows, either
  time ranges or, when few distinct times exist, (time, tiebreak-range)
  cells.  Chunks are window partitions of their own.
* Unbounded scans (forward / backward fill) run inside each chunk and take
  a carry-in from a small per-chunk summary table.
* Bounded look-back windows (lags, rolling statistics, histories) give each
  hot row its global position, re-cut the entity into fixed-size pieces and
  copy the last ``lookback`` rows of each piece into the next one as a halo,
  so every frame sees exactly the rows it would see in one partition.

Entities below the threshold take the plain ``Window.partitionBy(entity)``
plan with a single exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.spec import ICU, Panel

HOT_ROWS_CONF = "wardwatch.hotEntityRows"
CHUNK_ROWS_CONF = "wardwatch.chunkRows"
HOT_SAMPLE_CONF = "wardwatch.hotSampleRows"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 500_000
DEFAULT_HOT_SAMPLE = 2_000

_P = ["_ck_tmin", "_ck_tw", "_ck_fan", "_ck_bmin", "_ck_bspan"]


def _conf_int(spark, key: str, default: int) -> int:
    v = spark.conf.get(key, None)
    return int(v) if v else default


def _asc(panel: Panel) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in panel.order]


def _desc(panel: Panel) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in panel.order]


def entity_window(panel: Panel = ICU, extra_part: list[str] | None = None) -> WindowSpec:
    """Rows of one entity (or one chunk of it) in (time, tiebreak) order."""
    return Window.partitionBy(panel.entity, *(extra_part or [])).orderBy(*_asc(panel))


def hot_entities(df: DataFrame, panel: Panel = ICU) -> DataFrame | None:
    """Chunking parameters of the entities above the hot threshold, or None.

    Candidates come from a seeded Bernoulli sample of the key columns that
    holds about ``wardwatch.hotSampleRows`` rows of an entity at the
    threshold, so the detection shuffles a sample, not one row per entity
    and task; with a small threshold the sample is the whole table.  Exact
    parameters are then aggregated for the candidates only (a semi-join on
    the broadcast candidate list, at most twice rows / threshold entries
    in expectation).  Detection only decides which rows take the chunked
    plan; both plans give the same values.
    """
    spark = df.sparkSession
    hot_rows = _conf_int(spark, HOT_ROWS_CONF, DEFAULT_HOT_ROWS)
    chunk_rows = max(1, _conf_int(spark, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS))
    per_hot = _conf_int(spark, HOT_SAMPLE_CONF, DEFAULT_HOT_SAMPLE)
    e, t, tb = panel.entity, panel.time, panel.tiebreak
    keys = df.select(e, t, *([tb] if tb else []))
    frac = min(1.0, per_hot / max(hot_rows, 1))
    if frac < 1.0:
        seen = keys.sample(fraction=frac, seed=17).groupBy(e).agg(F.count(F.lit(1)).alias("n"))
        cand = seen.where(F.col("n") > hot_rows * frac / 2).select(e).collect()
        if not cand:
            return None
        cand_df = spark.createDataFrame([(r[0],) for r in cand], T.StructType([df.schema[e]]))
        keys = keys.join(F.broadcast(cand_df), on=e, how="left_semi")
    aggs = [F.count(F.lit(1)).alias("n"), F.min(t).alias("tmin"), F.max(t).alias("tmax"),
            F.approx_count_distinct(t).alias("d")]
    if tb:
        aggs += [F.min(tb).alias("bmin"), F.max(tb).alias("bmax")]
    rows = keys.groupBy(e).agg(*aggs).where(F.col("n") > hot_rows).collect()
    if not rows:
        return None
    params = []
    for r in rows:
        n, d = r["n"], max(r["d"], 1)
        bmin, bspan = (r["bmin"], r["bmax"] - r["bmin"] + 1) if tb else (0, 1)
        if not tb or d * chunk_rows >= n:
            # many distinct times: cut the time range
            tw, fan = max(1, math.ceil((r["tmax"] - r["tmin"] + 1) * chunk_rows / n)), 1
        else:
            # few distinct times: cut each time's rows by tiebreak range
            tw, fan = 1, math.ceil(n / (d * chunk_rows))
        params.append((r[e], int(r["tmin"]), int(tw), int(fan), int(bmin), int(bspan)))
    schema = T.StructType([T.StructField(e, df.schema[e].dataType)] +
                          [T.StructField(p, T.LongType()) for p in _P])
    return spark.createDataFrame(params, schema)


def _chunk_expr(panel: Panel) -> Column:
    t = F.col(panel.time).cast("long")
    cell = F.floor((t - F.col("_ck_tmin")) / F.col("_ck_tw")) * F.col("_ck_fan")
    if panel.tiebreak:
        b = F.col(panel.tiebreak).cast("double") - F.col("_ck_bmin")
        cell = cell + F.floor(b * F.col("_ck_fan") / F.col("_ck_bspan"))
    return cell.cast("long")


def _attach_chunks(df: DataFrame, panel: Panel, params: DataFrame) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary entities, the chunk number for hot ones."""
    j = df.join(F.broadcast(params), on=panel.entity, how="left")
    chunk = F.when(F.col("_ck_tw").isNull(), F.lit(0).cast("long")).otherwise(_chunk_expr(panel))
    return j.withColumn("_chunk", chunk).drop(*_P)


def _hot_positions(df: DataFrame, panel: Panel, params: DataFrame) -> DataFrame:
    """Rows of hot entities with ``_g``, their 0-based position in the entity."""
    hot = df.join(F.broadcast(params), on=panel.entity, how="inner")
    hot = hot.withColumn("_chunk", _chunk_expr(panel)).drop(*_P)
    hot = hot.withColumn("_r", F.row_number().over(entity_window(panel, ["_chunk"])))
    counts = hot.groupBy(panel.entity, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(panel.entity).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    hot = hot.join(offsets, on=[panel.entity, "_chunk"], how="inner")
    return hot.withColumn("_g", (F.col("_off") + F.col("_r") - 1).cast("long")).drop(
        "_off", "_r", "_chunk")


def over_entities(df: DataFrame, build: Callable[[WindowSpec], dict[str, Column]],
                  lookback: int, panel: Panel = ICU) -> DataFrame:
    """Add the columns ``build(w)`` returns, where ``w`` orders one entity's rows.

    ``build`` may only use frames that reach at most ``lookback`` rows back
    and none forward (lags, trailing rolling frames, trailing histories).
    """
    params = hot_entities(df, panel)
    if params is None:
        return df.withColumns(build(entity_window(panel)))
    spark = df.sparkSession
    piece = max(_conf_int(spark, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS), lookback, 1)
    cols = df.columns
    hot = _hot_positions(df, panel, params)
    body = hot.select(*cols, "_g", F.floor(F.col("_g") / piece).alias("_piece"),
                      F.lit(False).alias("_halo"))
    halo = hot.where(F.pmod(F.col("_g"), F.lit(piece)) >= piece - lookback).select(
        *cols, "_g", (F.floor(F.col("_g") / piece) + 1).alias("_piece"), F.lit(True).alias("_halo"))
    normal = df.join(F.broadcast(params.select(panel.entity)), on=panel.entity, how="left_anti")
    normal = normal.select(*cols, F.lit(None).cast("long").alias("_g"), F.lit(0).cast("long").alias("_piece"),
                           F.lit(False).alias("_halo"))
    parts = normal.unionByName(body)
    if lookback > 0:
        parts = parts.unionByName(halo)
    # ties in (time, tiebreak) keep the order their positions were given in
    w = Window.partitionBy(panel.entity, "_piece").orderBy(*_asc(panel), F.col("_g"))
    out = parts.withColumns(build(w))
    return out.where(~F.col("_halo")).drop("_g", "_piece", "_halo")


def with_position(df: DataFrame, name: str = "position", panel: Panel = ICU) -> DataFrame:
    """Add the 0-based position of each row within its entity's order."""
    params = hot_entities(df, panel)
    pos = (F.row_number().over(entity_window(panel)) - 1).cast("long")
    if params is None:
        return df.withColumn(name, pos)
    cols = df.columns
    normal = df.join(F.broadcast(params.select(panel.entity)), on=panel.entity, how="left_anti")
    hot = _hot_positions(df, panel, params).select(*cols, F.col("_g").alias(name))
    return normal.withColumn(name, pos).unionByName(hot)


def _scan(df: DataFrame, cols: list[str], panel: Panel, forward: bool, backward: bool,
          lead_fill: bool) -> DataFrame:
    """Gap filling along each entity's order.

    forward: last earlier present value; backward: next later present value;
    lead_fill (with forward): leading gaps from the entity's first present value.
    """
    params = hot_entities(df, panel)
    part = []
    if params is not None:
        df = _attach_chunks(df, panel, params)
        part = ["_chunk"]
    asc = entity_window(panel, part)
    desc = Window.partitionBy(panel.entity, *part).orderBy(*_desc(panel))
    run_f = asc.rowsBetween(Window.unboundedPreceding, 0)
    run_b = desc.rowsBetween(Window.unboundedPreceding, 0)
    whole = asc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = {}
    for c in cols:
        x = F.col(c)
        v = F.last(x, ignorenulls=True).over(run_f) if forward else x
        if backward:
            v = F.coalesce(v, F.last(x, ignorenulls=True).over(run_b))
        local[f"_loc_{c}"] = v
        if lead_fill:
            # first present value of the chunk; used only when nothing comes earlier
            local[f"_lead_{c}"] = F.first(x, ignorenulls=True).over(whole)
    out = df.withColumns(local)
    temp = [k for k in local]
    if params is None:
        final = {c: (F.coalesce(F.col(f"_loc_{c}"), F.col(f"_lead_{c}")) if lead_fill else F.col(f"_loc_{c}"))
                 for c in cols}
        return out.withColumns(final).drop(*temp)
    hot = df.join(F.broadcast(params.select(panel.entity)), on=panel.entity, how="left_semi")
    carry = _carry_table(hot, cols, panel, forward, backward, lead_fill)
    out = out.join(carry, on=[panel.entity, "_chunk"], how="left")
    final = {}
    for c in cols:
        v = F.col(f"_loc_{c}")
        if forward:
            v = F.coalesce(v, F.col(f"_cf_{c}"))
            if lead_fill:
                v = F.coalesce(v, F.col(f"_lead_{c}"), F.col(f"_ce_{c}"))
        if backward:
            v = F.coalesce(v, F.col(f"_cb_{c}"))
        final[c] = v
    drop = [x for x in out.columns if x.startswith(("_loc_", "_lead_", "_cf_", "_cb_", "_ce_"))]
    return out.withColumns(final).drop(*drop, "_chunk")


def _carry_table(hot: DataFrame, cols: list[str], panel: Panel, forward: bool,
                 backward: bool, lead_fill: bool) -> DataFrame:
    """One row per hot chunk with the values carried in from neighbouring chunks."""
    aggs = []
    for c in cols:
        keyed = F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in panel.order], F.col(c).alias("v")))
        if forward:
            aggs.append(F.max(keyed).alias(f"_last_{c}"))
        if backward or lead_fill:
            aggs.append(F.min(keyed).alias(f"_first_{c}"))
    summary = hot.groupBy(panel.entity, "_chunk").agg(*aggs)
    w = Window.partitionBy(panel.entity).orderBy("_chunk")
    wd = Window.partitionBy(panel.entity).orderBy(F.col("_chunk").desc())
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    nxt = wd.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = {}
    for c in cols:
        if forward:
            out[f"_cf_{c}"] = F.last(F.col(f"_last_{c}.v"), ignorenulls=True).over(prev)
            if lead_fill:
                out[f"_ce_{c}"] = F.first(F.col(f"_first_{c}.v"), ignorenulls=True).over(whole)
        if backward:
            out[f"_cb_{c}"] = F.last(F.col(f"_first_{c}.v"), ignorenulls=True).over(nxt)
    return summary.select(panel.entity, "_chunk", *[v.alias(k) for k, v in out.items()])


def fill_forward(df: DataFrame, cols: list[str], panel: Panel = ICU) -> DataFrame:
    """Each gap takes the entity's last earlier present value (no gap limit)."""
    return _scan(df, cols, panel, forward=True, backward=False, lead_fill=False)


def fill_backward(df: DataFrame, cols: list[str], panel: Panel = ICU) -> DataFrame:
    """Each gap takes the entity's next later present value."""
    return _scan(df, cols, panel, forward=False, backward=True, lead_fill=False)


def fill_forward_backward(df: DataFrame, cols: list[str], panel: Panel = ICU) -> DataFrame:
    """Forward fill, then leading gaps from the entity's first present value."""
    return _scan(df, cols, panel, forward=True, backward=False, lead_fill=True)


def fill_global(df: DataFrame, cols: list[str], panel: Panel = ICU, buckets: int = 1024,
                head: bool = True) -> DataFrame:
    """Forward then backward fill down the whole table in (entity, time, tiebreak) order.

    Values cross entities.  Computed in three balanced levels, never as one
    unpartitioned window: (1) forward fill inside each entity (hot entities
    chunked as above); (2) each entity's leading gaps take the last present
    value of the entities before it, from a one-row-per-entity summary
    scanned in entity-range buckets plus a carry over at most ``buckets``
    bucket rows; (3) the table's leading gap takes the first present value
    of the whole table (one aggregation), unless ``head`` is False.  The
    entity key must be numeric.
    """
    e = F.col(panel.entity)
    within = fill_forward(df, cols, panel)
    keyed = {c: F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in panel.order], F.col(c).alias("v")))
             for c in cols}
    summary = df.groupBy(panel.entity).agg(*[F.max(keyed[c]).alias(f"_l_{c}") for c in cols])
    summary = summary.select(panel.entity, *[F.col(f"_l_{c}.v").alias(f"_l_{c}") for c in cols])
    head_key = {c: F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in panel.id_cols], F.col(c).alias("v")))
                for c in cols}
    heads_aggs = [F.min(head_key[c]).alias(f"_h_{c}") for c in cols] if head else []
    bounds = df.agg(F.min(e).alias("lo"), F.max(e).alias("hi"), *heads_aggs).first()
    if bounds["lo"] is None:
        return within
    lo, span = int(bounds["lo"]), int(bounds["hi"]) - int(bounds["lo"]) + 1
    nb = max(1, min(buckets, span))
    summary = summary.withColumn("_b", F.floor((e - F.lit(lo)) * F.lit(nb) / F.lit(span)).cast("long"))
    wb = Window.partitionBy("_b").orderBy(panel.entity)
    prev_in_bucket = wb.rowsBetween(Window.unboundedPreceding, -1)
    local = summary.withColumns({f"_p_{c}": F.last(f"_l_{c}", ignorenulls=True).over(prev_in_bucket)
                                 for c in cols})
    by_bucket = summary.groupBy("_b").agg(*[
        F.max(F.when(F.col(f"_l_{c}").isNotNull(), F.struct(e.alias("k"), F.col(f"_l_{c}").alias("v")))).alias(f"_bl_{c}")
        for c in cols])
    # at most ``buckets`` rows: a single ordered partition is bounded
    prev_bucket = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_b = by_bucket.select("_b", *[F.last(f"_bl_{c}.v", ignorenulls=True).over(prev_bucket).alias(f"_bc_{c}")
                                       for c in cols])
    carry = local.join(F.broadcast(carry_b), "_b", "left").select(
        panel.entity, *[F.coalesce(f"_p_{c}", f"_bc_{c}").alias(f"_carry_{c}") for c in cols])
    heads = {c: None for c in cols}
    if head:
        heads = {c: (bounds[f"_h_{c}"]["v"] if bounds[f"_h_{c}"] is not None else None) for c in cols}
    out = within.join(carry, on=panel.entity, how="left")
    final = {}
    for c in cols:
        v = F.coalesce(F.col(c), F.col(f"_carry_{c}"))
        if heads[c] is not None:
            v = F.coalesce(v, F.lit(heads[c]))
        final[c] = v
    return out.withColumns(final).drop(*[f"_carry_{c}" for c in cols])


def panel_sort(df: DataFrame, partitions: int | None = None, panel: Panel = ICU) -> DataFrame:
    """Rows laid out by (entity, time, tiebreak) for writing.

    Range partitioning on the full key splits a huge entity across
    partitions (hash partitioning on the entity would not); each partition
    is then sorted locally.  Missing times sort last.
    """
    keys = [F.col(panel.entity).asc_nulls_last(), *_asc(panel)]
    parts = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return parts.sortWithinPartitions(*keys)
