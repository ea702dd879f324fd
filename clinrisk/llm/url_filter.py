"""URL filter: explicit rules first, and boosted trees over lexical features for the rest.

The trees see the length, depth, digit ratio and entropy of a URL, its parameters, and how
often labelled URLs with the same host suffix or first path part were blocked. A labelled
URL leaves itself out of these shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.rows import pack, unpack

SAMPLE_ROWS = 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, with its subdomains, and the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    size = F.greatest(F.size(letters), F.lit(1))
    share = F.transform(F.array_distinct(letters), lambda c: (F.size(letters) - F.size(F.array_remove(letters, c))) / size)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _keys(host: Column, path: Column) -> list[Column]:
    return [F.regexp_extract(host, r"([^.]*)$", 1), F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1),
            F.regexp_extract(path, r"^/([^/]*)", 1)]


def _features(urls: DataFrame, shares: list[DataFrame], mean: float) -> DataFrame:
    """Add ``features``; rows with a ``blocked`` label leave themselves out of the shares."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    own = "blocked" in urls.columns
    columns = [F.length(url), F.length(host), F.length(path), F.size(F.split(host, r"\.")), F.size(F.split(path, "/")),
               F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)), _entropy(url),
               F.length(F.regexp_replace(url, "[^=]", "")), F.length(F.regexp_replace(url, "[^-_%]", ""))]
    for k, share in enumerate(shares):
        urls = urls.withColumn(f"key_{k}", _keys(host, path)[k]).join(F.broadcast(share), f"key_{k}", "left")
        bad, all_ = F.coalesce(f"bad_{k}", F.lit(0)), F.coalesce(f"all_{k}", F.lit(0))
        if own:
            bad, all_ = bad - F.col("blocked"), all_ - 1
        columns.append((bad + 5 * mean) / (all_ + 5))
    return urls.withColumn("features", array_to_vector(F.array(*[c.cast("double") for c in columns])))


def filter_urls(urls: DataFrame, labelled: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url",
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (the one that decided, or null) and ``verdict`` (allow or block).

    ``labelled`` has columns ``url`` and ``blocked`` (0 or 1). About ``sample_rows`` distinct
    URLs of it, chosen by hash, train the trees, which judge every URL that no rule fits.

    Null URLs and those without ``://`` have an empty host and path and are judged by their
    other features. If the labels are not of both kinds, the trees' verdict is the one kind
    there is, or allow without labels. Columns of ``urls`` with the new names are replaced.
    """
    known = labelled.where("url is not null and blocked in (0, 1)").groupBy("url").agg(F.max("blocked").alias("blocked"))
    share = sample_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * share))
    host, path = host_and_path(F.col("url"))
    known = known.select("url", F.col("blocked").cast("int").alias("blocked"), host.alias("host"), path.alias("path")).checkpoint()
    bad, total = known.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.count("*")).first()
    out = pack(urls, url=url).withColumns({"host": host, "path": path})
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    if 0 < bad < total:
        # at most one row per URL of the bounded sample
        shares = [known.groupBy(key.alias(f"key_{k}")).agg(F.sum("blocked").alias(f"bad_{k}"), F.count("*").alias(f"all_{k}")).checkpoint()
                  for k, key in enumerate(_keys(F.col("host"), F.col("path")))]
        train = _features(known, shares, bad / total).withColumn("label", F.col("blocked").cast("double"))
        trees = GBTClassifier(maxIter=15, maxDepth=4, seed=1).fit(train.select("features", "label").coalesce(4))
        out = trees.transform(_features(out, shares, bad / total))
        guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    else:
        guess = F.lit("block" if bad else "allow")
    out = out.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow").otherwise(guess)
    return unpack(out, {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict})
