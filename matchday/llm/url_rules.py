"""Block and allow rules for web addresses, carried over redirects.

A rule names a host and the start of a path. It fits that host and all its
subdomains, and of the rules that fit an address the longest decides. A blocked page
is often reachable under further addresses. So addresses that lead to the same page
form groups, the connected components over these edges:

* an observed redirect, if the caller has a table of them;
* the page's canonical link, or a refresh that sends the reader elsewhere;
* the plain form of the address itself, without ``www.``, tracking parameters and a
  closing slash, to which most servers redirect.

An address without a rule of its own takes the decision of its group. An explicit
allow comes first there: a group with an allowed address is allowed, else one with a
blocked address is blocked. What no rule reaches is allowed.

Rules are joined, never looped over, so a list may have millions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import stored
from ..sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: A short list that has a whole top-level domain, exceptions below it and single folders.
RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?<=[?&])(?:utm_[^&=]*|gclid|fbclid)(?:=[^&]*)?(?:&|\z)"


def url_parts(url: str | Column) -> Column:
    """``host``, ``path`` and ``query`` (with its ``?``) of an address.

    The host is what follows the first ``://``, with A-Z in lower case. All three are
    empty for an address that is null or has no ``://``.
    """
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))

    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.struct(F.translate(part(r"\A([^/?#]*)"), _UPPER, _LOWER).alias("host"),
                    part(r"\A[^/?#]*([^?#]*)").alias("path"),
                    part(r"\A[^?#]*(\?[^#]*)").alias("query"))


def address(parts: Column) -> Column:
    """An address without scheme and fragment."""
    return F.concat(parts["host"], parts["path"], parts["query"])


def _plain(parts: Column) -> Column:
    query = F.regexp_replace(F.regexp_replace(parts["query"], _TRACKING, ""), r"[?&]\z", "")
    path = F.when(parts["path"] == "", F.lit("/")).otherwise(F.regexp_replace(parts["path"], r"(?<=.)/\z", ""))
    return F.concat(F.regexp_replace(parts["host"], r"\Awww\.", ""), path, query)


def _attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])


def _targets(html: Column, parts: Column) -> Column:
    """The addresses that a page names as its own or sends the reader to."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))

    def named(tag: Column) -> Column:
        canonical = F.lower(F.btrim(_attribute(tag, "rel"))) == "canonical"
        refresh = F.lower(F.btrim(_attribute(tag, "http-equiv"))) == "refresh"
        content = F.regexp_extract(_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1)
        return F.when(canonical, _attribute(tag, "href")).when(refresh, content)

    def whole(link: Column) -> Column:
        link = F.replace(F.btrim(link), F.lit("&amp;"), F.lit("&"))
        site, path = F.concat(F.lit("://"), parts["host"]), parts["path"]
        folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_replace(path, r"[^/]*\z", ""))
        return (F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), link)
                .when(link.startswith("//"), F.concat(F.lit(":"), link))
                .when(link.startswith("/"), F.concat(site, link))
                .when(link.startswith("?"), F.concat(site, path, link))
                .when(link.rlike(r"\A(?:#|[A-Za-z][A-Za-z0-9+.-]*:|\z)"), None)
                .otherwise(F.concat(site, folder, link)))
    return F.transform(F.filter(F.transform(F.transform(tags, named), whole), lambda u: u.isNotNull()),
                       lambda u: address(url_parts(u)))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(address, rule, verdict)`` for each of the ``addresses`` that a rule fits.

    ``addresses`` has ``address``, ``host`` and ``path``; ``rules`` has ``host``,
    ``path`` and ``verdict``. The longest rule decides, then the one with the longer
    host. Of two equal rules with different verdicts, allow decides.
    """
    known = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("start"))
             .agg(F.min("verdict").alias("verdict")))
    hosts = known.groupBy("rule_host").agg(F.collect_set(F.length("start")).alias("lengths"))
    depth = hosts.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    ends = F.array(*[F.substring_index("host", ".", -n) for n in range(1, max(depth, 1) + 1)])
    near = addresses.select("address", "path", F.explode(F.array_distinct(ends)).alias("rule_host")).join(hosts, "rule_host")
    starts = near.select("address", "rule_host", "path", F.explode("lengths").alias("length")).where("length <= length(path)")
    fitting = starts.withColumn("start", F.substr("path", F.lit(1), F.col("length"))).join(known, ["rule_host", "start"])
    rule = F.concat("rule_host", "start")
    best = fitting.groupBy("address").agg(
        F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict")).alias("best"))
    return best.select("address", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``pages`` has ``url`` and ``html``; other columns stay, but for those named like
    the new ones, which are replaced. ``redirects`` may list observed ones as whole
    addresses ``source`` and ``target``. ``rule`` is the rule that fits the address
    itself, else null. A page whose ``url`` is null or has no host is allowed, and
    rows that repeat come back as often.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [F.col(c) for c in pages.columns if c not in new]
    parts = url_parts("url")
    seen = stored(pages.select("url", parts.alias("parts"), _targets(F.col("html"), parts).alias("targets")).distinct()
                  .select(address(F.col("parts")).alias("address"),
                          F.array_union(F.array(_plain(F.col("parts"))), F.coalesce("targets", F.array())).alias("targets"))
                  .where("address <> ''"), "addresses")
    links = seen.select(F.col("address").alias("a"), F.explode("targets").alias("b"))
    if redirects is not None:
        links = links.unionByName(redirects.select(address(url_parts("source")).alias("a"),
                                                   address(url_parts("target")).alias("b")))
    edges = stored(links.where("a <> b and a <> '' and b <> ''")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "address-links")
    linked = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(linked, edges).withColumnRenamed("id", "address")

    known = seen.select("address").union(linked).distinct()
    own_parts = url_parts(F.concat(F.lit("://"), "address"))
    ruled = stored(fitting_rules(known.select("address", own_parts["host"].alias("host"), own_parts["path"].alias("path")),
                                 rules), "ruled-addresses")
    # "allow" sorts before "block", so the least verdict gives an explicit allow its precedence.
    shared = (groups.join(ruled, "address").groupBy("component").agg(F.min("verdict").alias("shared")))
    verdicts = (groups.join(shared, "component").select("address", "shared").join(ruled, "address", "full")
                .select(F.col("address").alias("_address"), "rule", F.coalesce("verdict", "shared").alias("verdict")))
    judged = pages.select(*kept, parts.alias("_parts")).withColumn("_address", address(F.col("_parts")))
    return (judged.join(verdicts, "_address", "left")
            .select(*[c for c in pages.columns if c not in new], "_parts.host", "_parts.path", "rule",
                    F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of every stored page under ``RULES``."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_pages(pages, rules).select("page_id", "host", "path", "rule", "verdict")
