"""Allow and block rules for page addresses, carried over to their aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .words import LOWER, UPPER

#: Query parameters that track visitors and do not change the page.
TRACKING = r"(?:utm_[^=&]*|ref|gclid|fbclid)(?:=[^&]*)?"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_address(url: Column) -> Column:
    """Host, path and query of a URL without scheme, fragment and tracking parameters: equal for one page.

    NULL without ://, as such texts name no page.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}(?=&|$)", ""), "^&", "")
    path = url_path(url)
    address = F.concat(url_host(url), F.when(path == "", "/").otherwise(path), F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept)))
    return F.when(url.contains("://"), address)


def page_target(html: Column) -> Column:
    """The address that a page names as its canonical one, or else sends its readers to; empty if there is none."""
    canonical = F.regexp_extract(html, r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)""", 1)
    link = F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    moved = F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    return F.replace(F.when(link != "", link).otherwise(moved), F.lit("&amp;"), F.lit("&"))


def _absolute(target: Column, url: Column) -> Column:
    """A link target as a whole URL, read from the page at `url`."""
    site = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    return (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def rule_table(spark, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """Rules given as (verdict, "host/path") pairs as a table with columns verdict and rule."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """`url`, its host, path, rule and verdict (allow or block), one row for each different URL.

    A rule `host/path` fits its host and all subdomains if the path of the URL
    starts with its path; the longest fitting rule decides, allow before block
    among equals. A URL without a rule is blocked if an alias is blocked.
    Aliases are URLs with the same page address, and those joined by canonical
    links, page refreshes and the `redirects` (url, target), over any number of
    steps. An explicit allow holds for its own URL whatever its aliases are.
    URLs that are NULL or lack :// have empty parts and no aliases; NULL pages link nowhere.
    """
    urls = stored(pages.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), page_address(F.col("url")).alias("address")), "urls")
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    named = rules.select("verdict", "rule", url_host(F.concat(F.lit("http://"), "rule")).alias("domain"), url_path(F.concat(F.lit("http://"), "rule")).alias("start"))
    fitting = urls.select("url", "path", F.explode(domains).alias("domain")).join(named, "domain").filter(F.col("path").startswith(F.col("start")))
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict")
    ruled = fitting.groupBy("url").agg(F.max(order).alias("best")).select(F.col("url").alias("of"), "best.rule", F.col("best.verdict").alias("explicit"))
    judged = stored(urls.join(ruled, F.col("url") == F.col("of"), "left").drop("of"), "ruled-urls")

    moves = pages.select("url", page_target(F.col("html")).alias("target")).filter("target <> ''")
    if redirects is not None:
        moves = moves.unionByName(redirects.select("url", "target"))
    aliases = components(moves.select(page_address(F.col("url")).alias("a"), page_address(_absolute(F.col("target"), F.col("url"))).alias("b")))
    grouped = judged.join(aliases, F.col("address") == F.col("node"), "left").withColumn("page", F.coalesce("root", "address")).drop("node", "root")
    blocked = grouped.filter("explicit = 'block'").select(F.col("page").alias("blocked")).distinct()
    reached = F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")
    return grouped.join(blocked, F.col("page") == F.col("blocked"), "left").select("url", "host", "path", "rule", F.coalesce("explicit", reached).alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """The verdict of its URL for each page: page_id, url, host, path, rule, verdict. Repeated rows are judged alike."""
    verdicts = judge_urls(pages, rules, redirects).withColumnRenamed("url", "__url")
    return pages.select("page_id", "url").join(verdicts, F.col("url").eqNullSafe(F.col("__url"))).drop("__url")
