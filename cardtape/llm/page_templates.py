"""Extract article text from web pages by inferring each host's template.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003. A page's tokens are
its block elements and text blocks, distinguished by their location in the page.

1. A token's occurrence vector holds its count on each of the host's pages. The vector is encoded as
   an XOR of hashes, which allows map-side aggregation and avoids skew from very large hosts.
2. Tokens with equal vectors form an equivalence class. A class is valid if it is frequent, contains
   an element, and has a consistent token order across pages.
3. Properly nested valid classes form the template. Its text tokens are boilerplate.
4. The remaining content fills the template's slots. The slot with the most prose is the article.
5. Pages with the same elements share a layout. A layout gets its own template if it contains
   classes that are rare across the host.

Templates cannot distinguish content from other text that varies between pages, so ads and comments
are also detected by their markup. Pages without a template fall back to single-page heuristics.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from cardtape.llm.batches import add_columns
from cardtape.llm.frames import join_to_groups, private_name
from cardtape.llm.page_outline import (
    FURNITURE,
    HEADING_TAGS,
    Block,
    Element,
    Outline,
    outline,
)
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize

MIN_PAGES = 3
MIN_SUPPORT = 0.25

_MIN_ORDERED = 0.9
# Weight of prose in a repeated container, such as a comment or teaser, when scoring its slot.
_RECORD_WEIGHT = 0.25
_TOKENS_SCHEMA = (
    "content_hash bigint, layout bigint, tokens array<struct<token: bigint, parent: bigint, "
    "kind: int, count: bigint, prose: bigint>>"
)
_TEMPLATE_SCHEMA = "host string, layout bigint, boilerplate array<bigint>, slot bigint"
_TEXT, _ELEMENT, _CONTAINER = range(3)


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Infer and materialize templates (`boilerplate` tokens and main `slot`) from `url` and `html`.

    A class must occur on at least `min_pages` pages. Classes on at least a `min_support` fraction of
    a host's pages form the row for that `host`, with a null `layout`. Rarer classes go into one row
    per `layout` that contains them, which limits each row to a few times the size of a page. Pages
    are deduplicated by content. Pages with no host, or with null or empty HTML, are ignored.
    """
    host_pages = pages.select(_extract_host().alias("host"), "html").where(
        "host != '' AND html != ''"
    )
    parsed = add_columns(host_pages, _TOKENS_SCHEMA, _read_tokens, ["html", "host"])
    page_key = xxhash64("host", "content_hash").alias("page")
    parsed = parsed.select("host", page_key, "layout", "tokens")
    row_num = row_number().over(Window.partitionBy("page").orderBy(xxhash64("tokens")))
    deduplicated = materialize(parsed.withColumn("copy", row_num).where("copy = 1"))
    occurrences = deduplicated.select("*", posexplode("tokens").alias("place", "found"))
    occurrences = occurrences.select("host", "page", "layout", "place", "found.*")

    token_stats = occurrences.groupBy("host", "token", "parent", "kind").agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        F.count("*").alias("size"),
        F.sum("prose").alias("prose"),
    )
    page_counts = materialize(
        deduplicated.groupBy("host").agg(F.count("*").alias("pages"))
    )
    frequent = materialize(token_stats.where(col("size") >= min_pages))
    element_vectors = frequent.where(col("kind") != _TEXT).select("vector")
    frequent = materialize(frequent.join(element_vectors, "vector", "left_semi"))
    ordered_classes = _find_ordered_classes(occurrences, frequent)
    valid = join_lookup(frequent, page_counts, ["host"]).join(
        ordered_classes, "vector", "left_semi"
    )
    valid = materialize(
        valid.withColumn("is_rare", col("size") < min_support * col("pages"))
    )

    token_list = collect_list(struct(*valid.columns, "own_prose")).alias("tokens")
    common = valid.where(~col("is_rare")).withColumn("own_prose", col("prose"))
    by_host = common.groupBy("host", lit(None).cast("bigint").alias("layout")).agg(
        token_list
    )
    page_tokens = occurrences.select(
        "page", "layout", "token", col("prose").alias("own_prose")
    )
    layout_tokens = join_to_groups(page_tokens, valid, "token", "page").groupBy(
        "layout", *valid.columns
    )
    by_layout = (
        layout_tokens.agg(F.sum("own_prose").alias("own_prose"))
        .groupBy("host", "layout")
        .agg(token_list)
    )
    groups = by_host.union(by_layout.where(array_contains("tokens.is_rare", True)))
    return materialize(
        groups.mapInArrow(
            partial(_build_templates, min_support=min_support), _TEMPLATE_SCHEMA
        )
    )


def extract_articles(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a `text` column with the article's blocks in page order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Null or empty `html`, or a page
    with no article, yields an empty string. A null or malformed `url` matches no template.
    Duplicate rows get the same text. Ties between containers resolve to the first one. There is no
    limit on page length or nesting depth, and empty input produces empty output.
    """
    host_col, layout_col, template_col, initial_text_col = map(
        private_name, ("host", "layout", "template", "text")
    )
    template_struct = struct("boilerplate", "slot").alias(template_col)
    host_templates = templates.where("layout IS NULL").select(
        col("host").alias(host_col), template_struct
    )
    layout_templates = templates.where("layout IS NOT NULL").select(
        col("layout").alias(layout_col), template_struct
    )

    def apply_host_templates(
        htmls: pa.Array, hosts: pa.Array, matched_templates: pa.Array
    ) -> list[tuple]:
        rows = zip(
            map(outline, htmls.to_pylist(), hosts.to_pylist()),
            matched_templates.to_pylist(),
        )
        return list(
            zip(
                *(
                    (_extract_article(page, template), _hash_layout(page.elements))
                    for page, template in rows
                )
            )
        )

    def apply_layout_templates(*columns: pa.Array) -> list[list[str]]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            [
                _extract_article(outline(*page), template) if template else text
                for *page, template, text in rows
            ]
        ]

    joined = join_lookup(
        pages.withColumn(host_col, _extract_host()), host_templates, [host_col], "left"
    )
    input_cols = ["html", host_col, template_col]
    articles = add_columns(
        joined, f"text string, {layout_col} long", apply_host_templates, input_cols
    ).drop(template_col)
    if not layout_templates.isEmpty():
        joined = join_lookup(
            articles.withColumnRenamed("text", initial_text_col),
            layout_templates,
            [layout_col],
            "left",
        )
        articles = add_columns(
            joined,
            "text string",
            apply_layout_templates,
            [*input_cols, initial_text_col],
        )
    return articles.drop(host_col, layout_col, template_col, initial_text_col)


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _hash_layout(elements: list[Element]) -> int:
    """Hash a page's element roles. Roles are host-specific, so hosts never share a layout."""
    return hash(frozenset(element.role for element in elements))


def _read_tokens(
    htmls: pa.Array, hosts: pa.Array
) -> tuple[list[int], list[int], list[list]]:
    """Return each page's content hash, layout and distinct tokens with counts and prose lengths."""
    content_hashes, layouts, tokens = [], [], []
    for elements, blocks in map(outline, htmls.to_pylist(), hosts.to_pylist()):
        counts, prose_lengths = Counter(), Counter()
        for container, weighted_length in _prose_by_container(elements, blocks).items():
            prose_lengths[container.role] = round(weighted_length)
        for element in elements:
            kind = _CONTAINER if element.is_container else _ELEMENT
            counts[element.role, element.parent and element.parent.role, kind] += 1
        for block in blocks:
            counts[block.token, block.element.role, _TEXT] += 1
            prose_lengths[block.token] += len(block.text) * block.is_content
        content_hashes.append(
            hash(tuple(block.token for block in blocks if block.is_content))
        )
        layouts.append(_hash_layout(elements))
        tokens.append(
            [
                (*token, count, prose_lengths[token[0]])
                for token, count in counts.items()
            ]
        )
    return content_hashes, layouts, tokens


def _find_ordered_classes(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the vectors of classes whose token order is the same on nearly all their pages."""
    classes = frequent.select("token", "vector", "size")
    members = join_to_groups(occurrences, classes, "token", "page")
    order_hash = xxhash64(sort_array(collect_list(struct("place", "token")))["token"])
    by_order = (
        members.groupBy("vector", "page")
        .agg(order_hash.alias("order"))
        .groupBy("vector", "order")
    )
    top_order_share = (F.max("count") / F.sum("count")).alias("share")
    return (
        by_order.count()
        .groupBy("vector")
        .agg(top_order_share)
        .where(col("share") >= _MIN_ORDERED)
    )


def _build_templates(
    batches: Iterable[pa.RecordBatch], min_support: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = (_build_template_tree(tokens.as_py()) for tokens in batch["tokens"])
        templates = [
            (
                _build_host_template(tokens)
                if layout is None
                else _build_layout_template(tokens, min_support)
            )
            for layout, tokens in zip(batch["layout"].to_pylist(), trees)
        ]
        boilerplate = pa.array(
            [text_tokens for text_tokens, _ in templates], pa.list_(pa.int64())
        )
        slots = pa.array([slot for _, slot in templates], pa.int64())
        rows = batch.select(["host", "layout"]).append_column(
            "boilerplate", boilerplate
        )
        yield rows.append_column("slot", slots).filter(slots.is_valid())


def _build_template_tree(tokens: list[dict]) -> dict[int, dict]:
    """Build the template top-down, adding each class once all its external parents are included."""
    pending_classes = defaultdict(dict)
    for token in tokens:
        if token["kind"] != _TEXT:
            pending_classes[token["vector"]][token["token"]] = token
    template: dict[int, dict] = {}

    def can_attach(elements: dict[int, dict]) -> bool:
        external_parents = (
            {element["parent"] for element in elements.values()}
            - elements.keys()
            - {None}
        )
        return external_parents <= template.keys()

    while ready_vectors := [
        vector for vector, elements in pending_classes.items() if can_attach(elements)
    ]:
        for vector in ready_vectors:
            template.update(pending_classes.pop(vector))
    vectors = {element["vector"] for element in template.values()}
    return template | {
        token["token"]: token
        for token in tokens
        if token["vector"] in vectors and token["parent"] in template
    }


def _build_host_template(tokens: dict[int, dict]) -> tuple[list[int], int | None]:
    """Return the boilerplate tokens and the container with the most non-boilerplate prose."""
    slot_lengths = {
        role: token["prose"]
        for role, token in tokens.items()
        if token["kind"] == _CONTAINER
    }
    text_tokens = [token for token in tokens.values() if token["kind"] == _TEXT]
    boilerplate_lengths = _boilerplate_prose_by_container(tokens, text_tokens)
    slot = max(
        sorted(slot_lengths),
        key=lambda role: slot_lengths[role] - boilerplate_lengths[role],
        default=None,
    )
    if slot is None or 2 * boilerplate_lengths[slot] >= slot_lengths[slot]:
        # Pages that share most of their prose indicate a duplicated article, not a template.
        return [], None
    return sorted(text["token"] for text in text_tokens), slot


def _build_layout_template(
    tokens: dict[int, dict], min_support: float
) -> tuple[list[int], int | None]:
    """Return a layout's boilerplate tokens and slot if its rare classes extend the host template.

    The slot is chosen by prose length per page. A class found on few of that slot's pages is treated
    as article content if it lies entirely within the slot (e.g. a shared quotation), or if such
    classes make up most of the slot.
    """
    slots = {
        role: token for role, token in tokens.items() if token["kind"] == _CONTAINER
    }
    if not slots:
        return [], None
    text_tokens = [token for token in tokens.values() if token["kind"] == _TEXT]
    boilerplate_lengths = _boilerplate_prose_by_container(tokens, text_tokens)
    content_lengths = {
        role: slots[role]["prose"] - boilerplate_lengths[role] for role in sorted(slots)
    }
    slot = max(
        content_lengths, key=lambda role: content_lengths[role] / slots[role]["size"]
    )
    if slot in _find_descendant_tokens(
        tokens, largest_slot := max(content_lengths, key=content_lengths.get)
    ):
        slot = largest_slot

    descendants = _find_descendant_tokens(tokens, slot)
    min_pages = min_support * slots[slot]["size"]
    outer_tokens = (token for role, token in tokens.items() if role not in descendants)
    outer_vectors = {
        token["vector"] for token in outer_tokens if token["kind"] != _TEXT
    }
    boilerplate = [text for text in text_tokens if text["size"] >= min_pages]
    if (
        2 * _boilerplate_prose_by_container(tokens, boilerplate)[slot]
        >= slots[slot]["prose"]
    ):
        return [], None
    infrequent = [
        text
        for text in text_tokens
        if text["size"] < min_pages and text["vector"] in outer_vectors
    ]
    remaining_length = (
        slots[slot]["own_prose"]
        - _boilerplate_prose_by_container(tokens, boilerplate, "own_prose")[slot]
    )
    if (
        2
        * sum(text["own_prose"] for text in infrequent if text["token"] in descendants)
        < remaining_length
    ):
        boilerplate += infrequent
    if not any(
        token["is_rare"] and token["prose"] for token in (slots[slot], *boilerplate)
    ):
        return [], None
    return sorted(text["token"] for text in boilerplate), slot


def _boilerplate_prose_by_container(
    tokens: dict[int, dict], text_tokens: list[dict], metric: str = "prose"
) -> Counter:
    """Sum the prose lengths of the text tokens by nearest enclosing container."""
    lengths = Counter()
    for text in text_tokens:
        role = text["parent"]
        while tokens[role]["kind"] != _CONTAINER:
            role = tokens[role]["parent"]
        lengths[role] += text[metric]
    return lengths


def _find_descendant_tokens(tokens: dict[int, dict], role: int) -> set[int]:
    """Return all tokens nested under an element, at any depth."""
    children = defaultdict(list)
    for token in tokens.values():
        children[token["parent"]].append(token["token"])
    descendants = children.pop(role, [])
    for descendant in descendants:
        descendants += children.pop(descendant, [])
    return set(descendants)


def _prose_by_container(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Sum weighted prose lengths by the nearest container whose role is unique on the page."""
    role_counts = Counter(element.role for element in elements)
    attribution: dict[Element, tuple[Element, float]] = {}
    for element in elements:
        if element.is_container and role_counts[element.role] == 1:
            attribution[element] = (element, 1.0)
        else:
            container, weight = attribution[element.parent]
            attribution[element] = (
                container,
                _RECORD_WEIGHT if element.is_container else weight,
            )
    prose_lengths: dict[Element, float] = defaultdict(float)
    for block in blocks:
        if block.is_content:
            container, weight = attribution[block.element]
            prose_lengths[container] += weight * len(block.text)
    return prose_lengths


def _extract_article(page: Outline, template: dict | None) -> str:
    boilerplate, slot = (
        (set(template["boilerplate"]), template["slot"]) if template else ((), None)
    )
    blocks = [
        block
        for block in page.blocks
        if block.is_content and block.token not in boilerplate
    ]
    if not blocks:
        return ""
    containers = [element for element in page.elements if element.role == slot]
    if len(containers) != 1:
        prose_lengths = _prose_by_container(page.elements, blocks)
        prominence = _compute_prominence(page)
        containers = [
            max(
                prose_lengths,
                key=lambda container: prose_lengths[container] * prominence[container],
            )
        ]
    root = _expand_to_heading(_narrow_container(containers[0], blocks, page), page)
    elements = _find_subtree_elements(page, [root]) | _find_sibling_slots(root, page)
    candidates = [
        block
        for block in page.blocks
        if block.element in elements and block.element.mark != FURNITURE
    ]
    return " ".join(
        block.text
        for block in _filter_content_blocks(
            candidates, boilerplate, root.tag == "article"
        )
    )


def _filter_content_blocks(
    blocks: list[Block], boilerplate: Container[int], in_article_tag: bool
) -> list[Block]:
    """Remove boilerplate from the blocks in the article's slots.

    A subheading followed by a retained block is kept even if it appears on every page. Links and
    ambiguous blocks are kept inside an `<article>`, and otherwise only between the first and last
    prose blocks.
    """
    retained = []
    should_keep = False
    subheading_tags = HEADING_TAGS - {"h1"}
    for block in reversed(blocks):
        should_keep = block.token not in boilerplate or (
            should_keep and block.element.tag in subheading_tags
        )
        if should_keep:
            retained.append(block)
    retained.reverse()
    content_indices = [
        index
        for index, block in enumerate(retained)
        if block.is_content or in_article_tag
    ]
    return (
        retained[content_indices[0] : content_indices[-1] + 1]
        if content_indices
        else []
    )


def _find_sibling_slots(slot: Element, page: Outline) -> set[Element]:
    """Return the elements in the slot's parent `<main>`, such as a lead, except repeated records."""
    if slot.tag == "article" or slot.parent is None or slot.parent.tag != "main":
        return set()
    role_counts = Counter(element.role for element in page.elements)
    subtree = _find_subtree_elements(page, [slot.parent])
    return subtree - _find_subtree_elements(
        page,
        (node for node in subtree if node.is_container and role_counts[node.role] > 1),
    )


def _find_subtree_elements(page: Outline, roots: Iterable[Element]) -> set[Element]:
    """Return the roots and their descendants in a single pass, regardless of nesting depth."""
    subtree = set(roots)
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _compute_prominence(page: Outline) -> dict[Element, int]:
    """Return weights that boost `<article>` and `<main>` content when no template applies."""
    prominence = dict.fromkeys(page.elements, 1)
    for tag in ("article", "main"):
        for element in _find_subtree_elements(
            page, (node for node in page.elements if node.tag == tag)
        ):
            prominence[element] *= 10
    return prominence


def _narrow_container(
    container: Element, blocks: list[Block], page: Outline
) -> Element:
    """Select the article among structurally identical subcontainers, such as table cells.

    The one with the most text is selected if it has multiple blocks and contains either the title
    or, on an unstructured page, most of the text. A container that directly holds prose is returned
    unchanged.
    """
    nearest_container: dict[Element, Element] = {}
    for element in page.elements:
        nearest_container[element] = (
            element if element.is_container else nearest_container[element.parent]
        )
    blocks_by_container = defaultdict(list)
    subtree = _find_subtree_elements(page, [container])
    for block in blocks:
        if nearest_container[block.element] is container:
            return container
        if block.element in subtree:
            blocks_by_container[nearest_container[block.element]].append(block)
    lengths = {
        candidate: sum(len(block.text) for block in group)
        for candidate, group in blocks_by_container.items()
    }
    largest = max(lengths, key=lengths.get, default=container)
    has_title = any(block.element.tag == "h1" for block in blocks_by_container[largest])
    is_unstructured = container.parent is None or largest.tag == "td"
    is_dominant = is_unstructured and 2 * lengths.get(largest, 0) > sum(
        lengths.values()
    )
    return (
        largest
        if len(blocks_by_container[largest]) > 1 and (has_title or is_dominant)
        else container
    )


def _expand_to_heading(container: Element, page: Outline) -> Element:
    """Expand an article body to its enclosing `<article>`, or to the parent containing its title."""
    for element in container.lineage():
        if element.tag == "article":
            return element
    parent = container.parent
    parent_has_title = any(
        element.tag == "h1" and element.parent is parent for element in page.elements
    )
    return parent if parent_has_title and parent.parent else container
