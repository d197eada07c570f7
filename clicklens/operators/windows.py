"""Per-key click sequences: order, later clicks, gaps, rolling distinct counts.

All of them order the clicks of a key by (click_time, click_seq), so equal
times are broken by the click id.  Key sets that share a column, such as the
ip, also share one shuffle by it: all their windows run in the same tasks.  Only
keys that are too long for a task are cut by time and put together again (see
:mod:`clicklens.operators.sequence`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_micros, epoch_seconds
from clicklens.operators.sequence import HOUR_US, PART, TimeParts, short_key_columns, stored_rows, time_parts, with_sequence, with_time_sequence

NO_CLICK_SECONDS = 3e10
"""Gap used when a key has no next (or previous) click; ln(1 + 3e10) = 24.124463."""

BATCH_GAP_BASE = 3_000_000_000
"""The online model's gap for a key's last click in a batch is this minus its epoch seconds."""

_T = "_w_t_us"


def key_name(keys: Sequence[str]) -> str:
    return "_".join(keys)


#: What each kind of ordered feature needs of its key's sequence.
_NEEDS = {
    "order": {"rank": "rank"},
    "future": {"rank": "rank", "size": "size"},
    "size": {"size": "size"},
    "next_gap": {"next": _T},
    "prev_gap": {"prev": _T},
}


def _needed(kind: str, name: str) -> dict:
    """Arguments of ``with_sequence`` for one feature, its columns named after it."""
    return {what: ({f"_w_{what}_{name}": source} if what in ("next", "prev") else f"_w_{what}_{name}") for what, source in _NEEDS[kind].items()}


def _value(kind: str, name: str) -> Column:
    part = {what: F.col(f"_w_{what}_{name}") for what in _NEEDS[kind]}
    if kind == "future":
        return part["size"] - 1 - part["rank"]
    if kind == "next_gap":
        return (part["next"] - F.col(_T)) / 1e6
    if kind == "prev_gap":
        return (F.col(_T) - part["prev"]) / 1e6
    return part["rank" if kind == "order" else "size"]


def add_key_sequences(
    df: DataFrame,
    wanted: Mapping[str, tuple[str, Sequence[str]]],
    *,
    time_col: str = "click_time",
    tie: str = "click_seq",
    parts: TimeParts | None = None,
) -> DataFrame:
    """Ordered features of several key sets: ``wanted`` maps a name to (kind, keys).

    * ``order``: earlier clicks of the key (0, 1, 2, ... without gaps)
    * ``future``: later clicks of the key (0 for the last)
    * ``size``: clicks of the key
    * ``next_gap`` / ``prev_gap``: seconds to the next click / since the
      previous one, null when there is none (0 for an equal time)

    All key sets hold the columns of ``parts`` (by default the first column of the
    first one), by which the clicks are shuffled once for all features.  ``tie``
    must be unique per click.
    """
    keyed = df.withColumn(_T, epoch_micros(time_col))
    parts = parts or time_parts(keyed, next(iter(wanted.values()))[1][:1], _T)
    order = [_T, tie]
    columns = [c for name, (kind, keys) in wanted.items() for c in short_key_columns(keys, order, **_needed(kind, name))]
    values = [_value(kind, name).alias(name) for name, (kind, _) in wanted.items()]
    out = None if parts.only_long else parts.short(keyed).select("*", *columns).select(*df.columns, *values)
    if parts.starts is None:
        return out
    long = rows = stored_rows(parts.long(keyed, _T))
    for name, (kind, keys) in wanted.items():
        found = with_sequence(rows, keys, order, F.col(PART), **_needed(kind, name))
        long = long.join(found.select(tie, _value(kind, name).alias(name)), tie)
    long = long.select(*df.columns, *wanted)
    return long if out is None else out.unionByName(long)


def add_key_sequence(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order_name: str | None = None,
    future_name: str | None = None,
    size_name: str | None = None,
    next_gap_name: str | None = None,
    prev_gap_name: str | None = None,
    **kw,
) -> DataFrame:
    """Ordered features of one key set, each under the name given for it (see :func:`add_key_sequences`)."""
    names = {"order": order_name, "future": future_name, "size": size_name, "next_gap": next_gap_name, "prev_gap": prev_gap_name}
    return add_key_sequences(df, {name: (kind, keys) for kind, name in names.items() if name}, **kw)


def add_click_order(df: DataFrame, keys: Sequence[str], name: str | None = None, **kw) -> DataFrame:
    """Earlier clicks with the same key, as ``{keys}_click_order``."""
    return add_key_sequence(df, keys, order_name=name or f"{key_name(keys)}_click_order", **kw)


def add_future_clicks(df: DataFrame, keys: Sequence[str], name: str | None = None, **kw) -> DataFrame:
    """Later clicks with the same key, as ``{keys}_future_clicks``."""
    return add_key_sequence(df, keys, future_name=name or f"{key_name(keys)}_future_clicks", **kw)


def log_gap(gap: str, fill: float = NO_CLICK_SECONDS, truncate: bool = False) -> Column:
    """ln(1 + gap in seconds), ``fill`` seconds for null; ``truncate`` rounds down to a long."""
    value = F.log1p(F.coalesce(F.col(gap), F.lit(float(fill))))
    return F.floor(value).cast("long") if truncate else value


def add_log_gaps(df: DataFrame, wanted: Mapping[str, Sequence[str]], kind: str = "next_gap", truncate: bool = False, **kw) -> DataFrame:
    """Log gaps to the next (or previous) click of several key sets; ``wanted`` maps names to keys."""
    found = add_key_sequences(df, {name: (kind, keys) for name, keys in wanted.items()}, **kw)
    return found.select(*df.columns, *[log_gap(name, truncate=truncate).alias(name) for name in wanted])


def add_next_click_gap(
    df: DataFrame,
    keys: Sequence[str],
    name: str | None = None,
    *,
    fill: float = NO_CLICK_SECONDS,
    truncate: bool = False,
    wrap_days: bool = False,
    **kw,
) -> DataFrame:
    """ln(1 + seconds to the key's next click), ``fill`` seconds when none.

    ``truncate`` rounds the log down to a long; ``wrap_days`` keeps only the
    seconds within a day (pmod 86400), as a days-dropping duration would.
    """
    out = name or (f"{key_name(keys)}_nextClickTime" if truncate else f"sample_{key_name(keys)}_nextClick")
    res = add_key_sequence(df, keys, next_gap_name="_w_gap", **kw)
    if wrap_days:
        res = res.withColumn("_w_gap", F.pmod("_w_gap", F.lit(86400.0)))
    return res.select(*df.columns, log_gap("_w_gap", fill, truncate).alias(out))


def add_prev_click_gap(
    df: DataFrame,
    keys: Sequence[str],
    name: str | None = None,
    *,
    fill: float = NO_CLICK_SECONDS,
    **kw,
) -> DataFrame:
    """ln(1 + seconds since the key's previous click), ``fill`` seconds when none."""
    out = name or f"sample_{key_name(keys)}_preClick"
    res = add_key_sequence(df, keys, prev_gap_name="_w_gap", **kw)
    return res.select(*df.columns, log_gap("_w_gap", fill).alias(out))


def add_next_click_seconds(
    df: DataFrame,
    keys: Sequence[str] = ("ip", "app", "device", "os"),
    name: str = "next_click",
    *,
    batch_col: str | None = "batch_id",
    time_col: str = "click_time",
    tie: str = "click_seq",
    parts: TimeParts | None = None,
) -> DataFrame:
    """Raw whole seconds to the next click of the key within its batch.

    A key's last click in the batch gets ``3,000,000,000 - epoch seconds``.
    """
    full_keys = ([batch_col] if batch_col else []) + list(keys)
    keyed = df.withColumn("_w_s", epoch_seconds(time_col)).withColumn(_T, epoch_micros(time_col))
    parts = parts or time_parts(keyed, full_keys[: 2 if batch_col else 1], _T)
    seq = with_time_sequence(keyed, full_keys, [_T, tie], _T, parts=parts, next={"_w_ns": "_w_s"})
    value = F.coalesce(F.col("_w_ns"), F.lit(BATCH_GAP_BASE)) - F.col("_w_s")
    return seq.select(*df.columns, value.cast("long").alias(name))


def _rolling(base: DataFrame, keys: Sequence[str], value: str, tie: str, spans: Sequence[int], later_ties: bool = True) -> DataFrame:
    """Running count of distinct values per key at every row of ``base``, in ``_w_cnt{i}`` for ``spans[i]``.

    All rows that a count depends on must be in one task.  Without ``later_ties``, rows at
    the same time count only up to the row itself, in the order of ``tie``.

    Every row becomes itself and the changes it brings.  All spans share one
    sweep: a run starts at the same occurrences for every span it starts
    for, so start events carry a +1 in each such span's column, and each span
    adds its own end events.  One running sum per column then gives every
    span's count in a single pass over the key.
    """
    seen = base.select("*", *short_key_columns([*keys, value], [_T, tie], prev={"_w_p": _T}, next={"_w_n": _T}))
    t, there = F.col(_T), F.col(value).isNotNull()
    deltas = [f"_w_d{i}" for i in range(len(spans))]

    def event(at: Column, values: list[Column], kind: int = 0) -> Column:
        # at one time, ends come first, then starts and rows
        return F.struct(at.alias("_w_et"), F.lit(kind).alias("_w_k"), *[v.cast("int").alias(d) for v, d in zip(values, deltas)])

    starts = event(t, [there & (F.col("_w_p").isNull() | (t - F.col("_w_p") >= F.lit(int(s)))) for s in spans], kind=1)
    ends = [
        event(
            t + F.lit(int(span)),
            [
                -(there & (F.col("_w_n").isNull() | (F.col("_w_n") - t >= F.lit(int(span))))).cast("int") if j == i else F.lit(0)
                for j in range(len(spans))
            ],
        )
        for i, span in enumerate(spans)
    ]
    row = event(t, [F.lit(0)] * len(spans), kind=2)
    events = F.filter(F.array(row, starts, *ends), lambda e: reduce(lambda a, b: a | b, [e["_w_k"] == 2, *[e[d] != 0 for d in deltas]]))
    order = ["_w_et", "_w_k"] if later_ties else ["_w_et", F.col("_w_k") > 0, tie, "_w_k"]
    counts = short_key_columns(keys, order, cumsum={f"_w_cnt{i}": d for i, d in enumerate(deltas)})
    swept = seen.select(*base.columns, F.inline(events)).select("*", *counts)
    return swept.filter(F.col("_w_k") == 2).drop("_w_et", "_w_k", *deltas)


def _count_column(log_floor: bool, i: int = 0) -> Column:
    count = F.col(f"_w_cnt{i}").cast("long")
    return F.floor(F.log(count.cast("double"))).cast("long") if log_floor else count


def add_rolling_nuniques(
    df: DataFrame,
    wanted: Mapping[str, Sequence[str]],
    value: str,
    span_us: int,
    *,
    time_col: str = "click_time",
    tie: str = "click_seq",
    parts: TimeParts | None = None,
    log_floor: bool = False,
    later_ties: bool = True,
) -> DataFrame:
    """Distinct ``value`` per key among clicks in (t - span, t], all clicks at t included, for several key sets.

    ``wanted`` maps names to keys, which all hold the first column of the first set;
    one shuffle by it serves them all.  Computed as a sweep, in O(n log n)
    however dense the window: an occurrence of (key, value) at time s covers
    [s, s + span).  Consecutive occurrences closer than ``span`` merge into one
    run, which emits +1 at its first occurrence and -1 at its last occurrence
    plus ``span``.  The distinct count at a click is the running sum of those
    events up to its time, with events at an equal time counted first.
    ``log_floor`` returns floor(ln(count)) instead.  Null values are not counted.
    Without ``later_ties``, clicks at t that come later in the order of ``tie`` do not count.
    Long keys are cut by time, and each part also gets the last earlier occurrences in its reach.
    """
    def counted(rows: DataFrame, *part: str) -> DataFrame:
        for name, keys in wanted.items():
            rows = _rolling(rows, [*keys, *part], value, tie, [span_us], later_ties).withColumn(name, _count_column(log_floor)).drop("_w_cnt0")
        return rows

    base = df.withColumn(_T, epoch_micros(time_col))
    parts = parts or time_parts(base, next(iter(wanted.values()))[:1], _T)
    out = None if parts.only_long else counted(parts.short(base)).select(*df.columns, *wanted)
    if parts.starts is None:
        return out
    columns = [*{c: None for keys in wanted.values() for c in keys}, value]
    rows = parts.with_earlier(stored_rows(parts.long(base, _T)), columns, _T, span_us, own="_w_own")
    long = counted(rows, PART).where("_w_own").select(*df.columns, *wanted)
    return long if out is None else out.unionByName(long)


def add_rolling_nunique(df: DataFrame, keys: Sequence[str], value: str, span_us: int, name: str, **kw) -> DataFrame:
    """:func:`add_rolling_nuniques` for one key set."""
    return add_rolling_nuniques(df, {name: keys}, value, span_us, **kw)


def rolling_nunique_spans(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    spans: dict[str, int],
    *,
    id_col: str = "click_seq",
    time_col: str = "click_time",
    log_floor: bool = False,
) -> DataFrame:
    """(id, one column per span) of rolling distinct counts, all spans in one sweep.

    ``spans`` maps output names to spans in microseconds.  ``id_col`` must be
    unique per row; it also breaks ties in time.  One neighbour pass and one
    sweep serve every span, so the cost does not multiply with the spans.
    """
    base = df.select(id_col, time_col, value, *keys).withColumn(_T, epoch_micros(time_col))
    parts = time_parts(base, keys[:1], _T)
    swept = _rolling(parts.short(base), keys, value, id_col, list(spans.values()))
    if parts.starts is not None:
        rows = parts.with_earlier(stored_rows(parts.long(base, _T)), [*keys, value], _T, max(spans.values()), own="_w_own")
        long = _rolling(rows, [*keys, PART], value, id_col, list(spans.values())).where("_w_own")
        swept = swept.unionByName(long.select(swept.columns))
    return swept.select(id_col, *[_count_column(log_floor, i).alias(name) for i, name in enumerate(spans)])


def add_rolling_apply(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    span_us: int,
    fn: Callable[[Column], Column],
    name: str,
    *,
    time_col: str = "click_time",
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """``fn`` of the values the key saw in (t - span, t], all clicks at t included.

    ``fn`` maps the array of those values to a scalar Column, for example
    ``lambda xs: F.array_max(xs)``.  Keys are split into time buckets at least
    ``span`` wide; each bucket also receives the previous bucket's last
    ``span`` of rows as context, so every frame is complete and no key sits in
    one task.  The frame holds every value, so cost grows with frame size;
    distinct counts have the cheaper :func:`add_rolling_nunique`.
    """
    width = max(int(bucket_us), int(span_us))
    t = epoch_micros(time_col)
    own = df.select("*", t.alias(_T), F.floor(t / width).cast("long").alias("_w_b"), F.lit(True).alias("_w_q"))
    ctx = (
        own.filter(F.col(_T) >= (F.col("_w_b") + 1) * width - int(span_us))
        .select(*keys, value, _T, (F.col("_w_b") + 1).alias("_w_b"), F.lit(False).alias("_w_q"))
    )
    both = own.unionByName(ctx, allowMissingColumns=True)
    frame = Window.partitionBy(*keys, "_w_b").orderBy(_T).rangeBetween(-(int(span_us) - 1), 0)
    res = both.withColumn(name, fn(F.collect_list(value).over(frame)))
    return res.filter(F.col("_w_q")).select(*df.columns, name)
