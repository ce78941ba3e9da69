"""Deal cleaning and the construction of labelled membership terms.

A deal is one membership sale. Cleaning removes export footers, waitlist
holds and incomplete rows; each remaining deal becomes a term that runs from
its activation to the next deal of the same account (or for its stated number
of months), labelled by what happened next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.functions.dates import add_months, parse_timestamp
from memberflow.functions.rules import (
    fixed_length_bin,
    length_months,
    sentinel_fallback,
    term_status,
)
from memberflow.functions.text import contains_keyword, non_null_count, null_count


def drop_null_keys(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null (removes export footer lines)."""
    return df.na.drop(how="any", subset=list(subset))


def drop_footer_rows(deals: DataFrame, key: str = "opportunity_id") -> DataFrame:
    return drop_null_keys(deals, [key])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name raises instead of being ignored."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}")
    return df.drop(*columns)


def with_activation(deals: DataFrame, raw: str = "activated_raw", out: str = "activated_at",
                    formats: Sequence[str] = P.DEAL_DATE_FORMATS) -> DataFrame:
    """Parse the activation text; text in no supported format becomes null."""
    return deals.withColumn(out, parse_timestamp(raw, formats))


def with_waitlist_flag(deals: DataFrame, name_col: str = "deal_name",
                       raw_col: str = "activated_raw", keyword: str = P.WAITLIST_KEYWORD,
                       out: str = "waitlisted") -> DataFrame:
    """Flag rows whose name mentions the keyword and whose raw activation is null."""
    return deals.withColumn(out, contains_keyword(name_col, keyword) & F.col(raw_col).isNull())


def exclude_flagged_ids(df: DataFrame, id_col: str, flag: Column) -> DataFrame:
    """Remove every row sharing an id with a flagged row (left anti join).

    The flagged ids are de-duplicated first, so a heavily repeated id costs
    one row on the build side; AQE broadcasts that side when it is small.
    """
    flagged = df.where(flag).select(id_col).distinct()
    return df.join(flagged, on=df[id_col].eqNullSafe(flagged[id_col]), how="left_anti")


def exclude_waitlisted(deals: DataFrame) -> DataFrame:
    flag = contains_keyword("deal_name", P.WAITLIST_KEYWORD) & F.col("activated_raw").isNull()
    return exclude_flagged_ids(deals, "deal_id", flag)


def with_missing_share(df: DataFrame, cols: Sequence[str], out: str = "missing_share") -> DataFrame:
    return df.withColumn(out, null_count(cols).cast("double") / F.lit(float(len(cols))))


def keep_complete_rows(df: DataFrame, cols: Sequence[str] = P.DEAL_COMPLETENESS_COLUMNS,
                       max_share: float = P.DEAL_MAX_MISSING_SHARE) -> DataFrame:
    """Rows whose share of nulls among ``cols`` is at most ``max_share``."""
    share = null_count(cols).cast("double") / F.lit(float(len(cols)))
    return df.where(share <= F.lit(max_share))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def with_length_used(deals: DataFrame, out: str = "membership_length_used") -> DataFrame:
    return deals.withColumn(out, sentinel_fallback("membership_length", "installments"))


def with_months(deals: DataFrame, text_col: str = "membership_length_used",
                out: str = "months", strict: bool = False) -> DataFrame:
    """Months of the membership length; a null length reads as ``no value``."""
    text = F.coalesce(F.col(text_col), F.lit(P.NO_VALUE))
    return deals.withColumn(out, length_months(text, strict=strict))


def with_practice_areas(deals: DataFrame, cols: Sequence[str] = P.PRACTICE_AREA_COLUMNS) -> DataFrame:
    n = non_null_count(cols)
    return deals.withColumns({
        "practice_area_count": n,
        "practice_area_type": F.when(n > 1, F.lit("Multiple")).otherwise(F.lit("single")),
    })


def cleaned_deals(deals: DataFrame, strict_lengths: bool = False) -> DataFrame:
    """Deals that become terms: footers, waitlist ids and incomplete rows removed,
    placeholder lengths replaced by installments, and a valid number of months.

    Rows with a null account or activation stay; they take part in the length
    quartiles before being dropped.
    """
    df = drop_footer_rows(deals)
    df = exclude_waitlisted(df)
    df = keep_complete_rows(df)
    df = with_length_used(df)
    df = fill_nulls(df, {"membership_type": P.NO_VALUE, "membership_length": P.NO_VALUE})
    df = with_months(df, strict=strict_lengths)
    return df.where(F.col("months").isNotNull())


# ---------------------------------------------------------------- length bins

def quantile_edges(df: DataFrame, col: str, q: int = 4) -> DataFrame:
    """One row holding the exact interpolated quantile edges of ``col``.

    ``percentile`` keeps a value -> count map per partial aggregate, so its
    memory follows the number of distinct values, not the number of rows.
    """
    probs = [i / q for i in range(q + 1)]
    return df.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]))
                  .alias("edges"))


def approx_quantile_edges(df: DataFrame, col: str, q: int = 4,
                          rank_error: float = 0.01) -> DataFrame:
    """Approximate quantile edges whose ranks are within ``rank_error * n`` of the target.

    The first and last edges are the exact minimum and maximum.
    """
    probs = [i / q for i in range(q + 1)]
    accuracy = max(int(round(2.0 / rank_error)), 1)
    agg = df.agg(
        F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in probs]), accuracy).alias("e"),
        F.min(col).alias("lo"), F.max(col).alias("hi"))
    edges = [F.col("lo")] + [F.col("e")[i] for i in range(1, q)] + [F.col("hi")]
    return agg.select(F.posexplode(F.array(*edges)).alias("i", "edge")).select(
        (F.col("i") / F.lit(float(q))).alias("q"), F.col("edge").cast("int").alias("edge"))


def edge_values(edges: DataFrame) -> list[float]:
    """The edges of a one-row :func:`quantile_edges` result (a bounded aggregate)."""
    row = edges.collect()[0]
    if row["edges"] is None:
        raise ValueError("no rows to take quantile edges from")
    return [float(e) for e in row["edges"]]


def with_quantile_bins(df: DataFrame, col: str, edges: DataFrame | Sequence[float],
                       labels: Sequence[str] = P.LENGTH_BIN_LABELS,
                       prefix: str = "length_bin") -> DataFrame:
    """Right-closed bins at the given edges; bin 0 includes its lower edge.

    ``edges`` is the one-row result of :func:`quantile_edges` or a list of
    ``len(labels) + 1`` numbers. Equal neighbouring edges raise, since the bins
    would overlap.
    """
    e = edge_values(edges) if isinstance(edges, DataFrame) else [float(x) for x in edges]
    q = len(labels)
    if len(e) != q + 1:
        raise ValueError(f"need {q + 1} edges, got {len(e)}")
    if any(e[i] == e[i + 1] for i in range(q)):
        raise ValueError(f"length quantile edges repeat: {e}")
    m = F.col(col).cast("double")
    ordinal = F.when((m >= e[0]) & (m <= e[1]), F.lit(0))
    for i in range(1, q):
        ordinal = ordinal.when((m > e[i]) & (m <= e[i + 1]), F.lit(i))
    out = df.withColumn(f"{prefix}_ordinal", ordinal)
    o = F.col(f"{prefix}_ordinal")
    return out.withColumns({
        prefix: F.element_at(F.array(*[F.lit(x) for x in labels]), o + 1),
        "lower_edge": F.element_at(F.array(*[F.lit(x) for x in e]), o + 1),
        "upper_edge": F.element_at(F.array(*[F.lit(x) for x in e]), o + 2),
    })


def with_fixed_length_bin(df: DataFrame, col: str = "months", out: str = "fixed_length_bin") -> DataFrame:
    return df.withColumn(out, fixed_length_bin(col))


def binned_deals(deals: DataFrame) -> DataFrame:
    """Cleaned deals with activation and their length quartile bin."""
    clean = with_activation(cleaned_deals(deals))
    return with_quantile_bins(clean, "months", quantile_edges(clean, "months"))


# ---------------------------------------------------------------- successors

# Rows with more copies than this are expanded in several generated chunks,
# so no single array holds all copies of a heavily repeated row.
COPY_CHUNK = 65_536


def successor_terms(df: DataFrame, account: str = "account_id", start: str = "activated_at",
                    deal: str = "deal_id", type_col: str = "membership_type",
                    carry: Sequence[str] = ("months", "length_bin")) -> DataFrame:
    """Each deal row with the next deal of its account (by start, nulls last, then deal id).

    Output columns: ``deal_id, seq, account_id, start_date, next_start, next_type,
    has_successor`` and ``carry``. ``seq`` numbers the copies of a deal id 1, 2, ...
    in the same order, and a repeated row's successor is its next copy.

    Exact copies are first collapsed into one row with a count, so both windows
    (per account for the successor, per deal id for ``seq``) run over distinct
    rows; a group of millions of copies costs one window row. The copies are
    generated again afterwards, chunk by chunk.
    """
    rows = df.where(F.col(account).isNotNull())
    keys = [deal, account, start, type_col, *carry]
    variants = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))

    tiebreak = [F.col(c).asc_nulls_last() for c in (type_col, *carry)]
    by_account = Window.partitionBy(account).orderBy(
        F.col(start).asc_nulls_last(), F.col(deal).asc_nulls_last(), *tiebreak)
    by_deal = Window.partitionBy(deal).orderBy(
        F.col(start).asc_nulls_last(), F.col(account).asc_nulls_last(), *tiebreak)
    by_deal_running = by_deal.rowsBetween(Window.unboundedPreceding, -1)
    variants = variants.withColumns({
        "__next_start": F.lead(start).over(by_account),
        "__next_type": F.lead(type_col).over(by_account),
        "__has_next": F.lead(F.lit(True)).over(by_account).isNotNull(),
        "__seq_offset": F.coalesce(F.sum("__copies").over(by_deal_running), F.lit(0)),
    })

    # Expand: chunk ids first, then the copies of each chunk.
    n_chunks = F.floor((F.col("__copies") - 1) / F.lit(COPY_CHUNK)) + 1
    chunked = variants.withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks.cast("long") - 1)))
    lo = F.col("__chunk") * COPY_CHUNK + 1
    hi = F.least(F.col("__copies"), (F.col("__chunk") + 1) * COPY_CHUNK)
    copies = chunked.withColumn("__copy", F.explode(F.sequence(lo, hi)))
    is_last = F.col("__copy") == F.col("__copies")
    return copies.select(
        F.col(deal).alias("deal_id"),
        (F.col("__seq_offset") + F.col("__copy")).cast("int").alias("seq"),
        F.col(account).alias("account_id"),
        F.col(start).alias("start_date"),
        F.when(is_last, F.col("__next_start")).otherwise(F.col(start)).alias("next_start"),
        F.when(is_last, F.coalesce(F.col("__next_type"), F.when(F.col("__has_next"), F.lit(P.NO_VALUE))))
        .otherwise(F.col(type_col)).alias("next_type"),
        (~is_last | F.col("__has_next")).alias("has_successor"),
        *[F.col(c) for c in carry],
    )


def label_terms(successors: DataFrame, as_of, grace_months: int = P.GRACE_MONTHS) -> DataFrame:
    """Dated terms with their end and status as of ``as_of`` (a required instant).

    A missing end is start plus the stated months; a term whose successor is
    typed ``no value`` is dropped.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    dated = successors.where(F.col("start_date").isNotNull())
    end = F.coalesce(F.col("next_start"), add_months("start_date", "months"))
    dated = dated.withColumn("end_date", end)
    status = term_status("has_successor", "next_type", "end_date", as_of, grace_months)
    return dated.withColumn("status", status).where(F.col("status").isNotNull())


TERM_COLUMNS = ("deal_id", "seq", "account_id", "start_date", "end_date", "months",
                "length_bin", "status")


def membership_terms(deals: DataFrame, as_of) -> DataFrame:
    """Raw deals (after the token rule) to labelled terms, one per surviving deal row."""
    if as_of is None:
        raise ValueError("as_of is required")
    successors = successor_terms(binned_deals(deals))
    return label_terms(successors, as_of).select(*TERM_COLUMNS)


def cleaning_funnel(deals: DataFrame, terms: DataFrame) -> DataFrame:
    """Row counts at each checkpoint of the term job, in one pass over the deals.

    Each checkpoint becomes a boolean column computed on the raw values (before
    any fill), and one aggregate counts them all.
    """
    footer_kept = F.col("opportunity_id").isNotNull()
    flagged = (drop_footer_rows(deals)
               .where(contains_keyword("deal_name", P.WAITLIST_KEYWORD) & F.col("activated_raw").isNull())
               .select(F.col("deal_id").alias("__flagged_id")).distinct())
    marked = deals.join(flagged, deals["deal_id"].eqNullSafe(flagged["__flagged_id"]), "left")
    share = null_count(P.DEAL_COMPLETENESS_COLUMNS).cast("double") / F.lit(
        float(len(P.DEAL_COMPLETENESS_COLUMNS)))
    marked = marked.withColumns({
        "__c2": footer_kept,
        "__c3": footer_kept & F.col("__flagged_id").isNull(),
    }).withColumn("__c4", F.col("__c3") & (share <= F.lit(P.DEAL_MAX_MISSING_SHARE)))
    marked = with_months(fill_nulls(with_length_used(marked),
                                    {"membership_type": P.NO_VALUE,
                                     "membership_length": P.NO_VALUE}))
    marked = marked.withColumn("__c5", F.col("__c4") & F.col("months").isNotNull())
    marked = marked.withColumn("__c6", F.col("__c5") & F.col("account_id").isNotNull() & parse_timestamp(
        "activated_raw", P.DEAL_DATE_FORMATS).isNotNull())
    counts = marked.agg(F.count(F.lit(1)).alias("c1"),
                        *[F.count_if(F.col(f"__c{i}")).alias(f"c{i}") for i in range(2, 7)])
    labelled = terms.agg(F.count(F.lit(1)).alias("c7"))
    names = ["raw_rows", "after_footer_removal", "after_waitlist_removal",
             "after_completeness_filter", "after_length_parsing", "dated_terms", "labelled_terms"]
    return stack_counts(counts, names[:6], 1).unionByName(stack_counts(labelled, names[6:], 7))


def stack_counts(wide: DataFrame, names: Sequence[str], first_step: int) -> DataFrame:
    """One (step, checkpoint, row_count) row per count column ``c<step>`` of a one-row table."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(first_step + i).alias("step"), F.lit(n).alias("checkpoint"),
                 F.col(f"c{first_step + i}").cast("bigint").alias("row_count"))
        for i, n in enumerate(names)]))
    return wide.select(stack.alias("s")).select("s.*")
