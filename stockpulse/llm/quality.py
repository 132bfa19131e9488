"""Quality rules per document, and verdicts on whole hosts whose documents mostly fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text import WORD, text_or_empty, words
from stockpulse.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host is rejected when this share of its documents, after shrinkage, fails the rules.
MAX_HOST_FAILURE = 0.8

# Window positions take the low 31 bits of a long, the window's hash the rest.
_POSITION = (1 << 31) - 1


def text_measures(docs: DataFrame, key: list[str]) -> DataFrame:
    """Counts that the rules use, for each row: the ``key`` columns and

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines holding a word that equal an earlier line; and
    ``n_repeat_words``, words inside three-word windows that occur at least twice in the text.
    A null text has no words. Everything runs per row, without a shuffle.
    """
    text = text_or_empty("text")
    base = docs.select(*key, text.alias("_text"), words(text).alias("_words"))
    hashed = base.withColumn("_hashes", F.expr("""
        slice(zip_with(zip_with(_words, slice(_words, 2, size(_words)), (a, b) -> xxhash64(a, b)),
                       slice(_words, 3, size(_words)), (ab, c) -> xxhash64(ab, c)),
              1, greatest(size(_words) - 2, 0))"""))
    # Only texts with a repeated hash go on. Each window becomes one long, hash bits above and
    # position below: sorted, equal windows are neighbours. Those are then compared as text, so
    # that a hash clash never counts.
    coded = hashed.select(*key, "_text", "_words", F.expr(f"""
        CASE WHEN size(array_distinct(_hashes)) < size(_hashes)
             THEN sort_array(transform(_hashes, (x, i) -> (x & ~{_POSITION}L) | i)) END""").alias("_coded"))
    near = coded.withColumn("_near", F.expr("""
        array_distinct(flatten(filter(
            zip_with(_coded, slice(_coded, 2, size(_coded)),
                     (a, b) -> CASE WHEN shiftright(a, 31) = shiftright(b, 31) THEN array(a, b) END),
            pair -> pair IS NOT NULL)))"""))
    windows = near.withColumn("_windows", F.expr(f"""
        array_sort(transform(_near, x -> struct(
            concat_ws(' ', slice(_words, cast(x & {_POSITION}L AS int) + 1, 3)) AS w,
            cast(x & {_POSITION}L AS int) AS i)))"""))
    starts = windows.withColumn("_starts", F.expr("""
        sort_array(array_distinct(flatten(filter(
            zip_with(_windows, slice(_windows, 2, size(_windows)),
                     (a, b) -> CASE WHEN a.w = b.w THEN array(a.i, b.i) END),
            pair -> pair IS NOT NULL))))"""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    return starts.select(
        *key,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
        .cast("long").alias("n_dup_lines"),
        # A window at i covers words i to i+2; count those that the window before hasn't covered.
        F.expr("""coalesce(aggregate(_starts, struct(0L AS n, -3 AS last),
            (s, i) -> struct(s.n + least(3, i - s.last) AS n, i AS last)).n, 0L)""").alias("n_repeat_words"))


def fails_rules(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT):
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_verdicts(measured: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """``host``, ``n_docs``, ``failure_rate`` (shrunk) and ``host_kept`` for each host in ``measured``.

    ``measured`` has a row per document with ``host`` and ``base_failed``. Failures are summed per
    host; the hosts' rates give an empirical beta prior by the method of moments (their variance
    less what sampling alone explains). Each rate is shrunk towards the prior's mean, so that a
    host with few documents is not rejected on their account alone. Only the prior's two numbers
    reach the driver. Without any document the result is empty.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    seen = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(F.col("n_failed") / F.col("n_docs")).alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("per_doc")).first()
    mean = min(max(seen["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max((seen["variance"] or 0.0) - spread * (seen["per_doc"] or 0.0), spread * 1e-4)
    strength = max(spread / between - 1, 1.0)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", rate.alias("failure_rate"), (rate < max_failure).alias("host_kept"))


def judge_documents(docs: DataFrame, *, key: tuple[str, ...] = ("doc_id",), host: str = "source",
                    min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The measures and verdict of each document: a row per input row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated windows. ``kept``: the document passes and so does its host. Documents without a host
    (null) form one host of their own. Empty input gives an empty result. Measures are written once
    to the shared folder, because both the host verdicts and the result read them.
    """
    extra = [F.col(c) for c in key]
    source = docs.select(*extra, F.col(host).alias("host"), "text")
    measured = materialize(
        text_measures(source, [*key, "host"])
        .withColumn("base_failed", fails_rules(min_words, max_repeat_percent)), "quality")
    hosts = host_verdicts(measured, max_host_failure).withColumnRenamed("host", "_host")
    return (measured.join(hosts, measured["host"].eqNullSafe(hosts["_host"])).select(
        *key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "host", "failure_rate"))


def keep_good_documents(docs: DataFrame, *, host: str = "source", min_words: int = MIN_WORDS,
                        max_repeat_percent: int = MAX_REPEAT_PERCENT,
                        max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The documents that pass the rules and whose host does too, with the input's columns.

    The verdict per document is taken where its text is; only hosts are joined back.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    measured = materialize(
        text_measures(docs.select("text", F.col(host).alias("host"), row.alias("row")), ["host", "row"])
        .withColumn("base_failed", fails_rules(min_words, max_repeat_percent))
        .select("host", "base_failed", F.when(~F.col("base_failed"), F.col("row")).alias("row")), "quality")
    hosts = host_verdicts(measured, max_host_failure).where("host_kept").select(F.col("host").alias("_host"))
    kept = measured.where(~F.col("base_failed")).join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left_semi")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
