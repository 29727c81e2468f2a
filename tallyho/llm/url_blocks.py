"""URL filter whose block decisions follow redirects and canonical links to every alias of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components
from tallyho.llm.scratch import stored

_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\bcontent\s*=\s*[\"'][^\"'>]*?url\s*=\s*([^\"'\s>]+)"

_TRACKING = r"(?i)(^|&)(utm[^=&]*|gclid|fbclid)(=[^&]*)?(?=&|$)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query under which a server answers alike: without scheme, fragment, closing slash and visit tracking."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    return F.when(url.contains("://"), F.concat(
        host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.regexp_replace(query, "^&*(?=.)", "?")))


def resolved(link: Column, url: Column) -> Column:
    """The full url that ``link`` means on the page at ``url``."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    site, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    from_folder = F.concat(F.regexp_replace(path, "[^/]*$", ""), F.regexp_extract(link, r"^([^?#]*)", 1))
    parts = F.aggregate(
        F.split(F.regexp_replace(from_folder, "^/", ""), "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(
            part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(
        link.startswith("//"), F.concat(F.lit("http:"), link)).when(
        link.startswith("/"), F.concat(site, link)).when(
        link.rlike("^[?#]"), F.concat(site, path, link)).otherwise(
        F.concat(site, F.lit("/"), F.array_join(parts, "/"), F.regexp_extract(link, r"^[^?#]*(.*)", 1)))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null. Each of ``rules`` is (verdict, host, path start)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``.

    A page with a fitting rule gets that rule's verdict. The others take part in alias groups: connected components over
    canonical links, redirects by ``meta refresh`` and addresses that differ only in scheme, fragment, closing slash or
    tracking parameters. A group with an allowed page is allowed, else one with a blocked page or link target is blocked;
    what remains is allowed. A target that is no page of the table can't allow its group, as anyone may link to an allowed
    address. ``pages`` needs ``page_id``, ``url`` and ``html``, any of which may be null; other columns are ignored. A url
    without ``://`` has an empty host and path and no alias. Repeated rows get equal verdicts, and an empty table gives an
    empty result.
    """
    url = pages["url"].cast("string")
    target = lambda pattern: resolved(F.nullif(F.regexp_extract(pages["html"].cast("string"), pattern, 1), F.lit("")), url)
    known = stored(pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"),
        F.array_compact(F.array(target(_LINK), target(_REFRESH))).alias("targets"),
    ).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)), "addresses")

    target = F.col("target")
    links = known.select("address", F.explode("targets").alias("target")).select(
        "address", address_of(target).alias("alias"), longest_rule(host_of(target), path_of(target), rules).alias("found"))
    groups = connected_components(links, "address", "alias").withColumnRenamed("node", "address")
    in_group = lambda rows: rows.join(groups, "address", "left").withColumn("member", F.coalesce("component", "address"))
    member = in_group(known.select("page_id", "host", "path", "address", "found"))
    blocked = in_group(links.where("found.verdict = 'block'").select(F.col("alias").alias("address"), "found").distinct())
    decided = member.select("member", "found").union(blocked.select("member", "found")).where(
        "found is not null and member is not null").groupBy("member").agg(
        F.min("found.verdict").alias("inherited"))  # "allow" comes before "block"
    return member.join(decided, "member", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))
