"""Main text of web pages: the slots that a host's page template leaves open.

Tokens of a page are its start tags, told apart by the elements around them, and its text blocks. Tokens that occur
equally often on every page of a host form an equivalence class. Classes on nearly all pages that hold tags as well as
texts make up the host's template, as far as their texts keep their places among the tags; all other text fills slots.
Markup tells which slots are asides (menus, adverts, forms and the like), an article or the rest. A page's main text is
what its article slots, or without those the rest, hold.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import named, other_columns, with_computed
from panelcast.session import cut_lineage

#: Comments, raw elements with their content, tags; unclosed raw elements reach to the end. A quote only opens a value after "=".
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
CLOSED = re.compile(r"</[a-z]+\s*>\Z", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements and words of class names that hold no article text.
ASIDE_TAGS = frozenset("head title nav header footer aside form button select menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo sidebar menu nav navigation navbar breadcrumb breadcrumbs header footer "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing social related recommended comment comments "
    "reply replies respond form login".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold running text, which their class names don't turn into an aside.
TEXT_TAGS = frozenset("html body article main p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Templates of all hosts up to this size are sent to every task; larger ones are joined by host.
BROADCAST_BYTES = 32 << 20
#: Fewer different pages don't tell a host's template from texts that happen to agree.
LEAST_PAGES = 3
#: Share of a host's different pages that a class of its template is on; some pages are cut off or lack a part.
LEAST_SHARE = 0.9


def is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if "=" not in attributes or tag in TEXT_TAGS:
        return False
    return any(not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", "".join(m).lower())) for m in NAMES.findall(attributes))


def is_open(match: re.Match[str]) -> bool:
    """Whether a comment or raw element lacks its end."""
    return not match[0].endswith("-->") if match[0].startswith("<!--") else bool(match[1]) and not CLOSED.search(match[0])


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def markup_tokens(page: str) -> list[tuple[int, int, int | None, str, bool]]:
    """Start, end, role, section and line-break flag of every tag.

    A start tag's role is a hash of its name and those of the open elements around it; other tags have none.

    The section after a tag is ``aside`` (menus, adverts, forms and the like), ``article`` or ``page``. An article
    begins its own section wherever it stands; tags left open inside a section end with it.
    """
    tokens: list[tuple[int, int, int | None, str, bool]] = []
    stack: list[tuple[str, str, int]] = [("", "page", 0)]
    # No tag ends behind the last ">", and without this bound every open one would be read to the end of the page.
    bound = page.rfind(">") + 1
    for match in MARKUP.finditer(page, 0, bound):
        tag = (match[3] or "").lower()
        if not tag:
            tokens.append((match.start(), len(page) if match.end() == bound and is_open(match) else match.end(), None, stack[-1][1], False))
            continue
        section, role = stack[-1][1], None
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                section = stack[depth][1]
                del stack[depth:]
        else:
            if tag in ("article", "main"):
                section = "article" if section != "aside" or stack[-1][0] in ASIDE_TAGS else section
            elif is_aside(tag, match[4]):
                section = "aside"
            if tag == "p" and stack[-1][0] == "p":
                stack.pop()
            role = text_hash(f"{stack[-1][2]} {tag}")
            if tag not in VOID and not match[4].rstrip().endswith("/"):
                stack.append((tag, section, role))
        tokens.append((*match.span(), role, stack[-1][1], tag not in INLINE))
    return tokens


def page_parts(page: str | None) -> tuple[list[int | None], list[tuple[int, str]]]:
    """Roles of a page's tags, and its text blocks with the number of tags before each.

    The blocks are those of the article sections, or of all sections beside the asides where the page has no article.
    Character references are decoded and white space becomes one space; inline elements don't end a block.
    """
    page = page or ""
    tags = markup_tokens(page)
    blocks: dict[str, list[tuple[int, list[str]]]] = {"aside": [(0, [])], "article": [(0, [])], "page": [(0, [])]}
    last, section = 0, "page"
    for seen, (start, end, _, following, breaks) in enumerate([*tags, (len(page), len(page), None, "", True)]):
        if not blocks[section][-1][1]:
            blocks[section][-1] = (seen, [])
        blocks[section][-1][1].append(page[last:start])
        if breaks:
            blocks[section].append((seen, []))
        last, section = end, following
    texts = {kind: [(seen, " ".join(html.unescape("".join(b)).split())) for seen, b in blocks[kind]] for kind in ("article", "page")}
    return [role for _, _, role, _, _ in tags], [t for t in texts["article"] if t[1]] or [t for t in texts["page"] if t[1]]


def page_tokens(page: str | None) -> tuple[list[int], list[int], list[bool]]:
    """Different tokens of a page in the order in which they first occur, how often they do, and whether they are texts."""
    roles, blocks = page_parts(page)
    places = [(seen, True, text_hash(text)) for seen, text in blocks] + [(i + 1, False, role) for i, role in enumerate(roles) if role is not None]
    counts: dict[tuple[int, bool], int] = {}
    for _, is_text, token in sorted(places, key=lambda p: (p[0], p[1])):
        counts[token, is_text] = counts.get((token, is_text), 0) + 1
    return [t for t, _ in counts], list(counts.values()), [is_text for _, is_text in counts]


def host_of(url: Column) -> Column:
    """Host of an address in lower case; a null or unusual address belongs to the host ''."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def join_small(rows: DataFrame, by_host: DataFrame, how: str) -> DataFrame:
    """Join a table with one row a host, which goes to every task if it measures less than ``BROADCAST_BYTES``."""
    by_host = cut_lineage(by_host)
    size = by_host.agg(F.sum(F.length(F.to_json(F.struct(*by_host.columns))))).first()[0] or 0
    return rows.join(F.broadcast(by_host) if size <= BROADCAST_BYTES else by_host, "host", how)


def token_classes(pages: DataFrame) -> DataFrame:
    """Per host, its frequent equivalence classes that hold tags and texts: ``classes``, structs of ``tokens`` and ``texts``.

    ``pages`` has one row for each different page. An occurrence vector, a token's count on every page of the host, is
    compared by a sum of hashes, so no task holds a whole vector. A host has few frequent tokens, however many its pages.
    """
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    each = pages.select("host", "page", F.explode(F.arrays_zip("tokens", "counts", "is_text")).alias("t")).select(
        "host", F.col("t.tokens").alias("token"), F.col("t.is_text").alias("is_text"), F.xxhash64("page", "t.counts").cast("decimal(20,0)").alias("mark"))
    vectors = each.groupBy("host", "token", "is_text").agg(F.sum("mark").alias("vector"), F.count("*").alias("on"))
    frequent = vectors.where(F.col("on") >= LEAST_PAGES * LEAST_SHARE).join(hosts, "host").where(F.col("on") >= F.col("pages") * LEAST_SHARE)
    classes = frequent.groupBy("host", "vector").agg(
        F.collect_list("token").alias("tokens"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    return classes.where("size(texts) BETWEEN 1 AND size(tokens) - 1").groupBy("host").agg(F.collect_list(F.struct("tokens", "texts")).alias("classes"))


def host_templates(pages: DataFrame) -> DataFrame:
    """Texts of every host's template: ``host`` and ``template``, their hashes.

    ``pages`` has host and html. A class is nested in the page like its tags; a text of it belongs to the template if
    it follows the same token of the class on every page that has it, and is a slot's content otherwise.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        tokens, counts, is_text = zip(*(page_tokens(t.as_py()) for t in texts), strict=True) if len(texts) else ((), (), ())
        return [pa.array(tokens, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32())), pa.array(is_text, pa.list_(pa.bool_()))]

    filled = pages.where(F.length("html") > 0).select("host", F.xxhash64("html").alias("page"), "html")
    read = with_computed(filled, "html", compute, "tokens array<long>, counts array<int>, is_text array<boolean>")
    different = cut_lineage(read.drop("html").dropDuplicates(["host", "page"]))
    found = join_small(different.select("host", "tokens"), token_classes(different), "inner").select("host", "tokens", F.explode("classes").alias("class"))
    members = found.select("host", "class.texts", F.array_intersect("tokens", "class.tokens").alias("members"))
    placed = members.select("host", "members", F.explode(F.array_intersect("texts", "members")).alias("text"))
    before = F.coalesce(F.get("members", (F.array_position("members", F.col("text")) - 2).cast("int")), F.lit(0))
    fixed = placed.groupBy("host", "text").agg(F.min(before).alias("least"), F.max(before).alias("most")).where("least = most")
    return fixed.groupBy("host").agg(F.collect_list("text").alias("template"))


def main_text(page: str | None, template: set[int]) -> str:
    """The page's text blocks besides the template's, joined by a space; all of them if nothing else is left."""
    blocks = [text for _, text in page_parts(page)[1]]
    return " ".join([b for b in blocks if text_hash(b) not in template] or blocks)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; the page itself is left out of the result.

    A null or empty page has an empty text. Repeated pages are extracted alike. A column named text is replaced.
    """
    kept = other_columns(pages, "text", page)
    rows = pages.select(F.struct(*map(named, kept)).alias("row"), host_of(named(url)).alias("host"), named(page).alias("html"))
    joined = join_small(rows, host_templates(rows), "left")

    def compute(batch: pa.StructArray) -> list[pa.Array]:
        return [pa.array([main_text(h, set(t or ())) for h, t in zip(batch.field(0).to_pylist(), batch.field(1).to_pylist(), strict=True)], pa.string())]

    done = with_computed(joined.select("row", F.struct("html", "template").alias("page")), "page", compute, "text string")
    return done.select(*[F.col("row")[c].alias(c) for c in kept], "text")
