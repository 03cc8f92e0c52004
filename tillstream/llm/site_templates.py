"""Extract articles from web pages by inferring each site's template.

Pages on a host are generated from the same templates, so tokens from one part of a template occur
equally often on any given page. Tokens with the same occurrence vector form an equivalence class,
and the valid classes nest to form the template (Arasu and Garcia-Molina, "Extracting structured
data from web pages", 2003). All other text fills the template's slots. The article is the content
of the slot with the most prose across the site, so it is found even on a page where an ad or a
comment is longer.

A token is a block element, a text run or the first word of a text run, qualified by its path.
Occurrence vectors are represented by sums over pages, so a host's pages never have to be collected
in one place. A template that is too large for one row is stored as one row per class and assembled
per layout (a page's set of elements). Each assembled row holds only the classes of those elements.
"""

import json
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    inline,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.functions.names import named, unique_column_name
from tillstream.llm.batches import limit_arrow_batch_bytes, map_texts, struct_array
from tillstream.llm.columns import text_or_empty, url_host, with_struct_fields
from tillstream.llm.markup import Page, parse_page
from tillstream.llm.slots import TemplateMatch, extract_article_texts
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

# Fields emitted for each token on a page. The attributes are the same on every page.
_TOKEN_ATTRIBUTES = ("token", "parent", "kind", "is_article", "has_headline")
_TOKEN_STATS = ("slot", "first_place", "occurrences", "prose_chars")
_TOKENS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(_TOKEN_ATTRIBUTES + _TOKEN_STATS, pa.int64()))
)
_ELEMENT, _TEXT, _OPENING = range(3)
_BODY = 0

# Text that recurs within variable prose may be a coincidence. It only counts as boilerplate if it
# appears on every page that fills the slot, and on at least this many pages.
_MIN_EVIDENCE_PAGES = 8
# Prose of this length is too long to be a site tagline or the edits between copies of an article.
_ARTICLE_CHARS = 300


def infer_templates(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
    row_tokens: int = 5_000,
) -> DataFrame:
    """Infer a ``template`` for each ``host``, as a JSON list of classes with parents first.

    A class must occur on at least ``min_pages`` pages, regardless of host size. Hosts with fewer
    pages, and pages whose URL has no host, get no template. The result is materialized and can be
    saved for reuse on later crawls.

    A host whose classes have more than ``row_tokens`` tokens gets one row per class instead, with
    the class in ``part`` and a null ``template``. No class is dropped in either case.
    """

    def tokenize_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_tokens(parse_page(html)) for html in htmls.to_pylist()),
            _TOKENS_ARROW_TYPE,
        )

    html = text_or_empty(html_col)
    host_pages = pages.select(
        url_host(named(url_col)).alias("host"), html.alias("html")
    )
    # Compare occurrence vectors by their dot product with pseudorandom per-page weights.
    weighted = host_pages.where("host != ''").withColumn(
        "weight", F.hash("html").cast("decimal(10)")
    )
    page_tokens = weighted.select(
        "host",
        "weight",
        inline(
            map_texts(
                col("html"),
                tokenize_pages,
                from_arrow_type(_TOKENS_ARROW_TYPE).simpleString(),
            )
        ),
    )
    tokens = page_tokens.groupBy("host", *_TOKEN_ATTRIBUTES).agg(
        count("*").alias("pages"),
        count_if(col("prose_chars") > 0).alias("filled"),
        F.sum(col("weight") * col("occurrences")).alias("vector"),
        F.min("slot").alias("slot"),
        *[F.sum(stat).alias(stat) for stat in _TOKEN_STATS[1:]],
    )
    tokens = materialize(tokens.where(col("pages") >= min_pages))
    # Drop classes with no element, which are just passages shared by several articles.
    class_key = ["host", "pages", "occurrences", "vector"]
    valid_tokens = tokens.join(tokens.where(col("kind") == _ELEMENT), class_key, "semi")
    # Rotating ads do not form a class, but most texts in their parent element recur.
    texts = tokens.where(col("kind") == _TEXT).groupBy(
        "host", col("parent").alias("token")
    )
    recurring_counts = texts.agg(F.sum("occurrences").alias("recurring"))
    # Store recurring text totals on the slot so that it is classified consistently across layouts.
    slot_text_stats = (
        valid_tokens.where(col("kind") == _TEXT)
        .groupBy("host", col("slot").alias("token"), "pages")
        .agg(F.sum("prose_chars").alias("chars"))
        .groupBy("host", "token")
        .agg(sort_array(collect_list(struct("pages", "chars"))).alias("wording"))
    )
    members = valid_tokens.join(recurring_counts, ["host", "token"], "left").fillna(
        0, "recurring"
    )
    members = members.join(slot_text_stats, ["host", "token"], "left")

    stat_cols = "filled", "prose_chars", "recurring", "wording"
    sorted_members = sort_array(
        collect_list(struct("first_place", *_TOKEN_ATTRIBUTES, "slot", *stat_cols))
    )
    classes = members.groupBy(class_key).agg(sorted_members.alias("members"))
    parts = materialize(
        classes.selectExpr("host", "struct(members, pages, occurrences) AS part")
    )
    size_flags = parts.groupBy("host").agg(
        (F.sum(size("part.members")) > row_tokens).alias("large")
    )
    parts = join_lookup(parts, materialize(size_flags), ["host"])
    assembled = _assemble_templates(parts.where("NOT large"), "host")
    unassembled = parts.where("large").drop("large")
    return materialize(assembled.unionByName(unassembled, allowMissingColumns=True))


def extract_articles(
    pages: DataFrame, templates: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add each page's article as ``text``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. A page whose host has no template is processed on its own.
    Null or empty HTML and boilerplate-only pages produce an empty string. All rows are preserved,
    including duplicates. Existing ``text`` and ``n_chars`` columns are overwritten.
    """
    limit_arrow_batch_bytes()

    @arrow_udf("text string, n_chars long")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parse_template = lru_cache(maxsize=256)(json.loads)
        for htmls, template_jsons in batches:
            texts = [
                _extract_article_text(
                    parse_page(html.as_py()),
                    parse_template(template_json.as_py() or "[]"),
                )
                for html, template_json in zip(htmls, template_jsons)
            ]
            lengths = pa.array(map(len, texts), pa.int64())
            yield struct_array(text=pa.array(texts, pa.string()), n_chars=lengths)

    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    html = text_or_empty(html_col)
    host_pages = pages.withColumn(host_col, url_host(named(url_col)))
    assembled = templates.where("template IS NOT NULL")
    parts = templates.where("template IS NULL")
    lookup = assembled.select("host", "template").toDF(host_col, template_col)
    if parts.isEmpty():
        joined = join_lookup(host_pages, lookup, [host_col], "left")
    else:
        large_hosts = materialize(parts.select(col("host").alias(host_col)).distinct())
        small_host_pages, large_host_pages = (
            join_lookup(host_pages, large_hosts, [host_col], how)
            for how in ("anti", "semi")
        )
        by_layout = _join_by_layout(
            large_host_pages, parts, html, host_col, template_col
        )
        joined = join_lookup(small_host_pages, lookup, [host_col], "left").unionByName(
            by_layout
        )
    return with_struct_fields(
        joined, extract(make_valid_utf8(html), template_col)
    ).drop(host_col, template_col)


def _join_by_layout(
    pages: DataFrame, parts: DataFrame, html: Column, host_col: str, template_col: str
) -> DataFrame:
    """Join each page to a template built from its host's classes containing any of its elements."""

    def extract_roles(htmls: pa.Array) -> pa.Array:
        roles = (
            {e.role for e in parse_page(markup).elements}
            for markup in htmls.to_pylist()
        )
        return pa.array(map(sorted, roles), pa.list_(pa.int64()))

    roles = map_texts(html, extract_roles, "array<long>")
    layout_col = unique_column_name(pages, "layout")
    layouts = materialize(
        pages.select(host_col, roles).toDF("host", "roles").distinct()
    )
    elements = layouts.selectExpr(
        "host", "xxhash64(roles) AS layout", "explode(roles) AS token"
    )
    parts = parts.selectExpr("host", "part.members[0].token AS first", "part")
    class_elements = parts.selectExpr("host", "first", "inline(part.members)").where(
        f"kind = {_ELEMENT}"
    )
    matched = join_lookup(
        elements, class_elements.select("host", "token", "first"), ["host", "token"]
    )
    classes = join_lookup(matched.drop("token").distinct(), parts, ["host", "first"])
    lookup = materialize(_assemble_templates(classes, "host", "layout")).toDF(
        host_col, layout_col, template_col
    )
    keyed = pages.withColumn(layout_col, xxhash64(roles))
    return join_lookup(keyed, lookup, [host_col, layout_col], "left").drop(layout_col)


def _assemble_templates(parts: DataFrame, *keys: str) -> DataFrame:
    """Group classes by ``keys`` and assemble each group into a JSON ``template``."""

    @arrow_udf("string")
    def build_templates(groups: pa.Array) -> pa.Array:
        return pa.array(
            (json.dumps(_build_class_tree(classes.as_py())) for classes in groups),
            pa.string(),
        )

    grouped = parts.groupBy(*keys).agg(
        sort_array(collect_list("part")).alias("classes")
    )
    return grouped.select(*keys, build_templates("classes").alias("template"))


def _tokens(page: Page) -> list[tuple[int, ...]]:
    """Return a tuple of attributes and statistics for each distinct token on a page."""
    first_seen = {}
    occurrences = Counter()
    prose_chars = Counter()
    for element in page.elements:
        parent = element.parent.role if element.parent else _BODY
        flags = int(element.is_article), int(element.first_child == "h1")
        first_seen.setdefault(
            element.role, (parent, _ELEMENT, *flags, element.slot.role, element.place)
        )
        occurrences[element.role] += 1
    for text in page.texts:
        token, slot = text.token, text.element.slot.role
        first_seen.setdefault(token, (text.element.role, _TEXT, 0, 0, slot, text.place))
        occurrences[token] += 1
        prose_chars[token] += text.prose_chars
        prose_chars[slot] += text.prose_chars
        if opening := text.opening:
            first_seen.setdefault(
                opening, (text.element.role, _OPENING, 0, 0, slot, text.place)
            )
            occurrences[opening] += 1
    return [
        (token, *fields, occurrences[token], prose_chars[token])
        for token, fields in first_seen.items()
    ]


def _build_class_tree(classes: list[dict]) -> list[dict]:
    """Build a tree of a host's valid equivalence classes, rooted at the body.

    A class whose members have parents in several other classes is split into parts that nest
    properly. Each node stores its ``tokens`` in their typical order, whether it ``repeats`` on a
    page, the mean length of variable ``prose`` in its slots, and the share of each element's texts
    that are ``recurring``. An opening word is valid only in the class of its parent element.
    """
    members = {
        member["token"]: member | {"class": class_id, "pages": token_class["pages"]}
        for class_id, token_class in enumerate(classes)
        for member in token_class["members"]
    }
    texts = [m for m in members.values() if m["kind"] == _TEXT and m["slot"] in members]
    recurring_chars = Counter()
    boilerplate_chars = Counter()
    for token, slot in members.items():
        text_stats = slot["wording"] or []
        recurring_chars[token] = chars = sum(entry["chars"] for entry in text_stats)
        boilerplate_chars[token] = sum(
            e["chars"] for e in text_stats if _is_boilerplate(slot, chars, e["pages"])
        )
    for text in texts:
        if not _is_boilerplate(
            members[text["slot"]], recurring_chars[text["slot"]], text["pages"]
        ):
            del members[text["token"]]
    for opening in [m for m in members.values() if m["kind"] == _OPENING]:
        if opening["class"] != members.get(opening["parent"], {}).get("class"):
            del members[opening["token"]]

    children = defaultdict(list)
    for member in members.values():
        children[member["parent"]] += [member] if member["token"] != _BODY else []
    # Nodes are keyed by (class ID, parent node ID).
    node_ids, members_by_node = {}, defaultdict(list)
    queue = [(members[_BODY], (members[_BODY]["class"], None))]
    for member, node in queue:
        node_id = node_ids.setdefault(node, len(node_ids))
        members_by_node[node].append(member)
        for child in children[member["token"]]:
            queue.append(
                (
                    child,
                    node if child["class"] == node[0] else (child["class"], node_id),
                )
            )

    def build_node(
        token_class: dict, parent: int | None, node_members: list[dict]
    ) -> dict:
        node_members = sorted(node_members, key=lambda member: member["first_place"])
        variable_chars = [
            (m["prose_chars"] - boilerplate_chars[m["token"]]) * (m["kind"] == _ELEMENT)
            for m in node_members
        ]
        return {
            "parent": parent,
            "repeats": token_class["occurrences"] > token_class["pages"],
            "tokens": [member["token"] for member in node_members],
            "prose": [
                round(chars / token_class["occurrences"], 1) for chars in variable_chars
            ],
            "recurring": [
                round(member["recurring"] / token_class["occurrences"], 2)
                for member in node_members
            ],
        }

    return [
        build_node(classes[class_id], parent, node_members)
        for (class_id, parent), node_members in members_by_node.items()
    ]


def _is_boilerplate(slot: dict, recurring_chars: int, page_count: int) -> bool:
    """Return whether a slot's recurring text is boilerplate rather than a duplicated article."""
    variable_chars = slot["prose_chars"] - recurring_chars
    threshold = _ARTICLE_CHARS * page_count
    if variable_chars <= 0:
        return not (
            slot["is_article"] or slot["has_headline"] and recurring_chars >= threshold
        )
    on_all_pages = page_count >= max(slot["filled"], _MIN_EVIDENCE_PAGES)
    return on_all_pages and variable_chars >= min(recurring_chars, threshold)


def _extract_article_text(page: Page, template: list[dict]) -> str:
    return "\n\n".join(
        text.content
        for text in extract_article_texts(page, _match_template(page, template))
    )


def _match_template(page: Page, template: list[dict]) -> dict[int, TemplateMatch]:
    """Match page tokens to template classes, keeping only those that follow their class's order."""
    positions = {text.token: text.place for text in reversed(page.texts)}
    positions |= {text.opening: text.place for text in reversed(page.texts)}
    positions |= {element.role: element.place for element in reversed(page.elements)}
    matches = {}
    for node_id, node in enumerate(template):
        entries = zip(node["tokens"], node["prose"], node["recurring"])
        present = [entry for entry in entries if entry[0] in positions]
        for i in _longest_non_decreasing_indices(
            [positions[entry[0]] for entry in present]
        ):
            token, prose, recurring = present[i]
            matches[token] = TemplateMatch(node_id, node["repeats"], prose, recurring)
    return matches


def _longest_non_decreasing_indices(values: list[int]) -> Iterator[int]:
    """Yield the indices of a longest non-decreasing subsequence in reverse order."""
    tails, predecessors = [], []
    for i, value in enumerate(values):
        length = bisect_right(tails, value, key=values.__getitem__)
        predecessors.append(tails[length - 1] if length else None)
        tails[length : length + 1] = [i]
    i = tails[-1] if tails else None
    while i is not None:
        yield i
        i = predecessors[i]
