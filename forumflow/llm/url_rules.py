"""Allow and block rules for web addresses, matched by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT_VERDICT = "allow"
# Hexadecimal digits of the digest that rules and addresses are joined on; the rest is compared afterwards.
PREFIX_DIGITS = 8


def with_location(pages: DataFrame) -> DataFrame:
    """Add `host` (after the first ://, A-Z lower-cased) and `path` (from there to ? or #) of `url`.

    Both are empty for a null url and for one without ://.
    """
    rest = "if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')"
    host = f"coalesce(regexp_extract({rest}, '^[^/?#]*', 0), '')"
    lower = f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    path = f"coalesce(regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')"
    return pages.withColumns({"host": F.expr(lower), "path": F.expr(path)})


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages` (url).

    `rules` has host, path and verdict. A rule fits its host and all subdomains where the
    address's path starts with the rule's. Among fitting rules the longest host wins, then the
    longest path, then `block` before `allow`. `rule` is the winner's host and path, or null where
    none fits and `default` holds. Columns of `pages` with the new names are replaced; repeated
    rows stay; rules with a null are ignored.

    Each different location is expanded once into its host suffixes and the parts of its path that
    end in a slash. These meet the rules on a short digest prefix, so an address is never compared
    with all rules. Only as many labels and path parts are expanded as the rules have.
    """
    rules = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.expr("sha2(concat(host, ' ', regexp_extract(path, '^.*/', 0)), 256)").alias("rule_digest"),
    ).where("rule_digest IS NOT NULL AND rule_verdict IS NOT NULL").distinct()
    labels, parts = rules.agg(F.max(F.expr("size(split(rule_host, '[.]'))")), F.max(F.expr("size(split(rule_path, '/'))"))).first()
    pages = with_location(pages.drop("host", "path", "rule", "verdict"))
    hosts = f"transform(sequence(1, least({labels or 1}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"
    # substring_index(path, '/', n) lacks the n-th slash; without any part only '' is looked up.
    paths = f"transform(sequence(0, least({parts or 1}, size(split(path, '/'))) - 1), n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    expressions = (
        pages.select("host", "path").distinct()
        .select("host", "path", F.explode(F.expr(hosts)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.expr(paths)).alias("prefix"))
        .select("host", "path", F.expr("sha2(concat(suffix, ' ', prefix), 256)").alias("digest")))
    short = lambda column: F.substring(column, 1, PREFIX_DIGITS)
    fits = expressions.join(rules, (short("digest") == short("rule_digest")) & F.expr("digest = rule_digest AND startswith(path, rule_path)"))
    best = fits.groupBy("host", "path").agg(F.expr(
        "max(struct(length(rule_host) AS a, length(rule_path) AS b, rule_verdict AS verdict, concat(rule_host, rule_path) AS rule))").alias("best")).select("host", "path", "best.rule", "best.verdict")
    return pages.join(best, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the default rules for every page's address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
