"""Quality rules whose cutoffs are proven to spare good documents.

One rule rejects a document when any of its signals exceeds its cutoff.  The cutoffs
tighten together in fixed steps.  In each stratum (a language, say) the labelled good
documents test the steps in this order, from the loosest on, and the first step that
fails ends the search.  A step passes if the exact binomial probability of seeing so
few good documents rejected, were the true rate as high as allowed, is below the
error level.  Because the order is fixed beforehand, the number of steps costs
nothing; the level is divided by the number of strata alone.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.llm.frames import checkpointed

_SPACE = " \t\n\x0b\x0c\r"

# Customary limits of the signals in filters for web text, and the steps in which all of them tighten.
LIMITS = {"symbols": 0.1, "capitals": 0.3, "duplicate_lines": 0.3, "repeated_words": 0.3}
STEPS = (2.0, 1.5, 1.2, 1.0, 0.8, 0.65, 0.5, 0.4, 0.3, 0.2, 0.1)
MOST_BROADCAST = 10_000


def _removed(text: Column, pattern: str) -> Column:
    """Number of ASCII characters of the pattern in the text."""
    return (F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by the repeated windows, from (hash, position) pairs in order."""
    def repeated(pair: Column, k: Column) -> Column:
        same = (F.get(windows, k - 1)["hash"] == pair["hash"]) | (F.get(windows, k + 1)["hash"] == pair["hash"])
        return F.when(same, pair["at"])

    places = F.array_sort(F.array_compact(F.transform(windows, repeated)))
    state = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-size).alias("last"))
    return F.aggregate(
        places, state,
        lambda s, at: F.struct((s["covered"] + F.least(F.lit(size), at - s["last"])).alias("covered"), at.alias("last")),
        lambda s: s["covered"],
    )


def signals(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), window: int = 3) -> DataFrame:
    """The columns keep of docs, with counts of each text.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_capitals
    (A-Z), n_lines (with a word), n_dup_lines (equal to an earlier one) and
    n_repeat_words (in runs of window words that occur twice or more).  Words lie
    between ASCII white space.  A null text counts as an empty one: all are 0.
    """
    trimmed = F.btrim("__text", F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    hashes = F.transform(
        F.slice("__words", 1, F.greatest(F.size("__words") - (window - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("__words", i + k) for k in range(1, window)]),
    )
    pairs = F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    kept = [F.col(f"`{c}`") for c in keep]
    counted = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    return (
        docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("__text"))
        .select(*kept, "__text", words.alias("__words"), lines.alias("__lines"))
        .select(
            *kept,
            F.size("__words").cast("long").alias("n_words"),
            F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            _removed(F.col("__text"), "[#*$%&|<>]+").alias("n_symbols"),
            _removed(F.col("__text"), "[A-Z]+").alias("n_capitals"),
            F.size("__lines").cast("long").alias("n_lines"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            hashes.alias("__hashes"),
        )
        .select(*kept, *counted, F.when(F.size(F.array_distinct("__hashes")) < F.size("__hashes"), pairs).otherwise(none).alias("__pairs"))
        .select(*kept, *counted, _repeated_words(F.col("__pairs"), window).alias("n_repeat_words"))
    )


def shares() -> dict[str, Column]:
    """The signals that rules judge, each from 0 to 1 and higher for worse texts."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def log_binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Log of the probability of at most k successes in n trials; 0 where k is not below the mean."""
    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + F.log(F.lit(rate / (1 - rate)))
        top = F.greatest(term, s["total"])
        total = top + F.log1p(F.exp(F.least(term, s["total"]) - top))
        return F.struct(term.alias("term"), total.alias("total"))

    none = n * F.log1p(F.lit(-rate))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    summed = F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda s: s["total"])
    return F.when(k < n * rate, summed).otherwise(0.0)


def certified_cutoffs(
    good: DataFrame, stratum: str, risk: float = 0.01, error: float = 0.05, steps: tuple[float, ...] = STEPS
) -> DataFrame:
    """(stratum, max_<signal> for each signal): the tightest cutoffs that good documents certify.

    good has the counts of labelled good documents.  With probability 1 - error, at
    most a share risk of all good documents of any stratum exceeds a cutoff.  The
    cutoffs are null in a stratum with too few good documents, or with too many over
    the loosest cutoffs: without any rejected, 100 strata need about 760 documents
    each for a risk of 1 %, and four need 437.
    """
    rules = shares()
    over = [F.count_if(reduce(or_, [rules[name] > step * limit for name, limit in LIMITS.items()])) for step in steps]
    counts = checkpointed(good.groupBy(stratum).agg(F.count("*").alias("n"), F.array(*over).alias("rejected")))
    level = error / max(1, counts.count())
    passed = F.transform("rejected", lambda k: log_binomial_tail(F.col("n"), k, risk) <= F.log(F.lit(level)))
    failed_at = F.array_position(passed, F.lit(False))
    last = F.when(failed_at == 0, len(steps)).otherwise(failed_at).cast("int") - F.when(failed_at == 0, 1).otherwise(2)
    step = F.get(F.array(*map(F.lit, steps)), last)
    return counts.select(stratum, *[(step * limit).alias(f"max_{name}") for name, limit in LIMITS.items()])


def judge(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    label: str = "quality", risk: float = 0.01, error: float = 0.05, least_words: int = 50,
) -> DataFrame:
    """(key, counts, base_failed, kept) for every document.

    base_failed: fewer than least_words words, or more than half of them in repeated
    runs.  kept: neither that nor over a certified cutoff of the document's stratum.
    labels marks good documents with 1; those that fail the base rules certify
    nothing.  Documents without a stratum share one, and without labels only the
    base rules reject.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    source = docs.withColumn("__stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    counted = checkpointed(signals(source, text, (key, "__stratum")).withColumn("base_failed", failed))
    marked = labels.where(F.col(label) == 1).select(key).distinct()
    cutoffs = certified_cutoffs(counted.where(~F.col("base_failed")).join(marked, key, "left_semi"), "__stratum", risk, error)
    over = F.lit(False)
    for name, share in shares().items():
        over = over | F.coalesce(share > F.col(f"max_{name}"), F.lit(False))
    few = cutoffs.count() <= MOST_BROADCAST
    return counted.join(F.broadcast(cutoffs) if few else cutoffs, "__stratum", "left").select(
        *[c for c in counted.columns if c != "__stratum"], (~F.col("base_failed") & ~over).alias("kept")
    )
