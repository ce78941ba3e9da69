"""Business rules as ordered ``when`` chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow import presets as P


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# An integer, possibly with surrounding white space; an integral decimal ('12.0') counts.
_INTEGER_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"


def integer_text(c: str | Column) -> Column:
    """Integer value of text such as ``' 24 '`` or ``'12.0'``; null when not integral."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^\s*([+-]?\d+)", 1)
    return F.when(c.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def length_months(c: str | Column, strict: bool = False) -> Column:
    """Months of a free-text membership length; null means invalid.

    First match on the lower-cased text: contains ``membership`` gives the first
    blank-separated token times 12; contains ``months`` gives the first token;
    otherwise the whole text as an integer.
    """
    t = F.lower(_col(c))
    first = F.split(t, " ").getItem(0)
    first_int = integer_text(first)
    months = (
        F.when(t.contains("membership"), F.try_multiply(first_int, F.lit(12)))
        .when(t.contains("months"), first_int)
        .otherwise(integer_text(t))
    )
    months = months.try_cast("int")
    if strict:
        uses_token = t.contains("membership") | t.contains("months")
        bad = uses_token & first_int.isNull()
        msg = F.concat(F.lit("membership length has no integer first token: "), t)
        return F.when(bad, F.raise_error(msg).cast("int")).otherwise(months)
    return months


def sentinel_fallback(value: str | Column, fallback: str | Column,
                      sentinels: Sequence[str] = P.LENGTH_SENTINELS) -> Column:
    """``fallback`` when ``value`` is exactly a placeholder text, else ``value``."""
    value = _col(value)
    return F.when(value.isin(list(sentinels)), _col(fallback)).otherwise(value)


def timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text, independent of
    the session time zone (the value is carried as text, not as an instant)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else (
        value.isoformat() if hasattr(value, "isoformat") else str(value))
    return F.lit(text).cast("timestamp_ntz")


def term_status(has_successor: str | Column, next_type: str | Column, end: str | Column,
                as_of, grace_months: int = P.GRACE_MONTHS) -> Column:
    """Status of a term from its successor, its end and the evaluation instant.

    Returns null for terms to drop (successor typed ``no value``).
    """
    has_successor, next_type, end = _col(has_successor), _col(next_type), _col(end)
    as_of_lit = timestamp_literal(as_of)
    cutoff = F.timestamp_add("MONTH", F.lit(-grace_months), as_of_lit)
    return (
        F.when(has_successor & (next_type == P.NO_VALUE), F.lit(None).cast("string"))
        .when(has_successor & next_type.isin(list(P.TERM_STATUSES)), next_type)
        .when(has_successor, F.lit(P.RENEWAL))
        .when(end <= cutoff, F.lit(P.CHURNED))
        .when(end <= as_of_lit, F.lit(P.EXPIRED))
        .otherwise(F.lit(P.ACTIVE))
    )


def collapse_categories(c: str | Column, allowed: Sequence[str], default: str) -> Column:
    """Values outside ``allowed`` become ``default``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))


def closed_flag(stage: str | Column) -> Column:
    """``Closed`` for the two closing stages, else ``Ongoing`` (null included)."""
    return F.when(_col(stage).isin(list(P.CLOSED_STAGES)), F.lit("Closed")).otherwise(
        F.lit("Ongoing"))


def dropout_stage(stage: str | Column, review_set: str | Column, review_done: str | Column,
                  meeting_set: str | Column) -> Column:
    """Funnel stage where an opportunity left, from its stage and milestone times."""
    stage = _col(stage)
    rs, rd, ms = (_col(x).isNotNull() for x in (review_set, review_done, meeting_set))
    last_milestone = (
        F.when(ms, F.lit(P.MILESTONES[2]))
        .when(rd, F.lit(P.MILESTONES[1]))
        .when(rs, F.lit(P.MILESTONES[0]))
        .otherwise(F.lit(P.OPPORTUNITY_CREATED))
    )
    return (
        F.when(stage == P.DEAL_STAGE, F.lit(P.DEAL_STAGE))
        .when(rs & ~rd & ~ms, F.lit(P.MILESTONES[0]))
        .when(rs & rd & ~ms, F.lit(P.MILESTONES[1]))
        .when(stage == P.NO_DEAL_STAGE, last_milestone)
        .when(stage == P.PROSPECT_STAGE, F.lit(P.OPPORTUNITY_CREATED))
        .when(stage.isin(list(P.MILESTONES)), stage)
        .otherwise(F.lit(P.PLEASE_CHECK))
    )


def interval_position(ts: str | Column, start: str | Column, end: str | Column) -> Column:
    """Where a time lies relative to a closed interval."""
    ts, start, end = _col(ts), _col(start), _col(end)
    return (
        F.when((start <= ts) & (ts <= end), F.lit("within range"))
        .when(ts < start, F.lit("below start date"))
        .when(ts > end, F.lit("higher than end date"))
        .otherwise(F.lit("Please check"))
    )


def fixed_length_bin(months: str | Column, edges: Sequence[float] = P.FIXED_LENGTH_EDGES,
                     labels: Sequence[str] = P.LENGTH_BIN_LABELS) -> Column:
    """Right-closed bins over fixed edges; the first bin includes its lower edge."""
    m = _col(months)
    out = F.when((m >= edges[0]) & (m <= edges[1]), F.lit(labels[0]))
    for i in range(1, len(edges) - 1):
        out = out.when((m > edges[i]) & (m <= edges[i + 1]), F.lit(labels[i]))
    return out


def slug(name: str) -> str:
    """snake_case field name for a category value (``'APPT. SETTER'`` -> ``appt_setter``)."""
    out = []
    prev_us = True
    for ch in name.lower():
        if ch.isalnum():
            out.append(ch)
            prev_us = False
        elif not prev_us:
            out.append("_")
            prev_us = True
    return "".join(out).strip("_")
