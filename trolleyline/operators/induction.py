"""Infer a retailer's selectors from its pages alone.

Values are classified by regex, and a product tile is detected as an innermost element that contains both
a name and a price. Candidate selectors are then generated from every class attribute, and the one that
best identifies the tiles, or a given field within them, is proposed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.markup import Page
from trolleyline.functions.prices import AMOUNT
from trolleyline.functions.selectors import selector_matches
from trolleyline.functions.sizes import SIZE
from trolleyline.functions.text import SPACE, collapse
from trolleyline.operators.elements import PageColumn, parse_pages
from trolleyline.sources.specs import RetailerSpec, Specs

# Regex for each field's values, in order of precedence. A name must have at least two words.
FIELD_PATTERNS = {
    "price": rf"^{SPACE}*+(?:£{SPACE}?{AMOUNT}|[0-9]++\.[0-9]{{2}}|[0-9]++p){SPACE}*+\z",
    "weight": rf"^{SPACE}*+(?:{SIZE}|(?i:each|x[0-9]++){SPACE}*+\z)",
    "name": rf"\p{{L}}{{2}}{SPACE}++\p{{L}}{{2}}",
}
MIN_PRECISION = 0.5

_LOCATION_KEY = ["retailer", "scrape_date", "tag", "attr_name"]
_CANDIDATE_KEY = [*_LOCATION_KEY, "preference", "match_kind", "class_value"]


def _extract_classed_elements(page: Page, _: RetailerSpec | None) -> list[tuple]:
    """Extract elements with a class. Only these can be selected, so each includes its classless descendants' text."""
    elements, texts = [], {None: []}
    for node, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        attributes = page.attributes(node)
        texts[node] = [] if "class" in attributes else texts[parent]
        texts[node].append(page.own_text(node))
        if "class" in attributes:
            elements.append(
                (
                    node,
                    page.last_descendants[node],
                    tag,
                    attributes["class"],
                    attributes,
                    texts[node],
                )
            )
    return elements


CLASSED_ELEMENTS = PageColumn(
    "elements array<struct<node: int, last: int, tag: string, class_attr: string, attrs: map<string, string>, "
    "texts: array<string>>>",
    _extract_classed_elements,
)


def propose_selectors(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return the best tile, name, price and weight selector for each retailer and day.

    `hits` counts the selector's matches that have the role, `precision` is hits over all its matches, and
    `spec_agreement` is the fraction of hits also matched by the retailer's current selector, if there is one.
    """
    ranking_window = """PARTITION BY retailer, scrape_date, role
                    ORDER BY evidence * precision DESC, preference, tag, class_value, attr_name"""
    return (
        _generate_candidate_selectors(
            _with_spec_agreement(_count_roles(_extract_values_with_roles(pages)), specs)
        )
        .groupBy(*_CANDIDATE_KEY, "role")
        .agg(
            *exprs(
                "sum(count) AS hits",
                "sum(evidence) AS evidence",
                "sum(int(agrees) * count) AS agreeing",
            )
        )
        .selectExpr(
            "*",
            f"hits / sum(hits) OVER (PARTITION BY {', '.join(_CANDIDATE_KEY)}) AS precision",
        )
        .filter(f"role IS NOT NULL AND precision > {MIN_PRECISION}")
        .selectExpr("*", f"row_number() OVER ({ranking_window}) AS place")
        .filter("place = 1")
        .selectExpr(
            "retailer",
            "scrape_date",
            "role AS selector",
            "tag",
            "match_kind",
            "class_value",
            "nullif(attr_name, 'class') AS attr_name",
            "hits",
            "precision",
            "agreeing / hits AS spec_agreement",
        )
    )


def _extract_values_with_roles(pages: DataFrame) -> DataFrame:
    """Return one row per text or attribute value of each element with a class, with its `role` in a tile, if any.

    The class attribute is never a field value, so its row represents the element itself and gets the role
    `tile` if the element is one. Tiles are detected within per-page arrays to avoid shuffling elements.
    """

    def classify_entry(entry: Column) -> Column:
        pattern_matches = (
            F.when(entry["value"].rlike(pattern), role)
            for role, pattern in FIELD_PATTERNS.items()
        )
        matched_role = F.when(
            ~entry["key"].eqNullSafe("class"), F.coalesce(*pattern_matches)
        )
        return F.struct(
            entry["key"].alias("attr_name"),
            entry["value"].alias("value"),
            matched_role.alias("look"),
        )

    def with_entries(element: Column) -> Column:
        text_entry = F.struct(
            F.lit(None).cast("string").alias("key"),
            F.array_join(element["texts"], "").alias("value"),
        )
        entries = F.transform(
            F.array_append(F.map_entries(element["attrs"]), text_entry), classify_entry
        )
        return element.withField("entries", entries).dropFields("attrs", "texts")

    contains_name, contains_price = (
        _has_marked_descendant_sql(
            f"transform(elements, element -> array_contains(element.entries.look, '{role}'))"
        )
        for role in ("name", "price")
    )
    return (
        parse_pages(
            pages.select("page_id", "retailer", "scrape_date", "html"),
            None,
            CLASSED_ELEMENTS,
        )
        .withColumn("elements", F.transform("elements", with_entries))
        .selectExpr(
            "*",
            f"zip_with({contains_name}, {contains_price}, (name, price) -> name AND price) AS holders",
        )
        .selectExpr(
            "*",
            f"zip_with(holders, {_has_marked_descendant_sql('holders')}, (holds, deeper) -> holds AND NOT deeper) AS is_box",
        )
        .selectExpr("*", f"{_has_marked_ancestor_sql('is_box')} AS in_box")
        .selectExpr(
            "page_id",
            "retailer",
            "scrape_date",
            "inline(arrays_zip(elements, is_box, in_box))",
        )
        .selectExpr(
            "* EXCEPT (elements)",
            "elements.tag",
            "elements.class_attr",
            "inline(elements.entries)",
        )
        .selectExpr(
            "*",
            "CASE WHEN is_box AND attr_name = 'class' THEN 'tile' WHEN in_box THEN look END AS role",
        )
    )


def _marked_indices_sql(mask: str) -> str:
    return (
        f"array_compact(transform({mask}, (marked, place) -> if(marked, place, NULL)))"
    )


def _has_marked_descendant_sql(mask: str) -> str:
    """Return SQL that checks, in linear time, whether each of a page's `elements` has a descendant marked in `mask`."""
    next_marked_nodes = f"""flatten(zip_with({_marked_indices_sql(mask)}, array_prepend({_marked_indices_sql(mask)}, 0),
        (place, earlier) -> array_repeat(elements[place].node, coalesce(place - earlier, 0))))"""
    return f"zip_with(elements, {next_marked_nodes}, (element, node) -> coalesce(node <= element.last, false))"


def _has_marked_ancestor_sql(mask: str) -> str:
    """Return SQL that checks whether each of a page's `elements` has a marked ancestor. Marked elements must not nest."""
    previous_subtree_ends = f"""flatten(zip_with(
        array_prepend({_marked_indices_sql(mask)}, -1), array_append({_marked_indices_sql(mask)}, size(elements) - 1),
        (place, later) -> array_repeat(get(elements, place).last, later - place)))"""
    return f"zip_with(elements, {previous_subtree_ends}, (element, reach) -> element.node <= reach)"


def _count_roles(values: DataFrame) -> DataFrame:
    """Compute the `count` and `evidence` score of each role per location (tag, attribute and class).

    For names, the score is the total length of each page's distinct values, which penalises labels repeated
    in every tile and truncated text. For other roles it equals the count.
    """
    name_dedup_keys = exprs(
        "if(role = 'name', value, NULL) AS name",
        "if(role = 'name', page_id, NULL) AS page_id",
    )
    return (
        values.groupBy(*_LOCATION_KEY, "class_attr", "role", *name_dedup_keys)
        .count()
        .groupBy(*_LOCATION_KEY, "class_attr", "role")
        .agg(
            *exprs(
                "sum(count) AS count", "sum(coalesce(length(name), count)) AS evidence"
            )
        )
    )


def _with_spec_agreement(role_counts: DataFrame, specs: Specs) -> DataFrame:
    """Add `agrees`: whether the role's current selector matches the location, or null if there is no such selector."""
    selector_cases = " ".join(
        f"WHEN '{role}' THEN spec.{role}_sel" for role in ("tile", *FIELD_PATTERNS)
    )
    matches_element = selector_matches(*exprs("present", "tag", "class_attr"))
    matches_attribute = F.expr(
        "lower(present.attr_name) <=> nullif(attr_name, 'class')"
    )
    return (
        specs.attach(role_counts)
        .selectExpr("* EXCEPT (spec)", f"CASE role {selector_cases} END AS present")
        .withColumn(
            "agrees",
            F.when(F.isnotnull("present"), matches_element & matches_attribute),
        )
    )


def _generate_candidate_selectors(role_counts: DataFrame) -> DataFrame:
    """Explode each class attribute into candidate selectors: single token, exact match, or token prefix up to a hyphen.

    Ties are broken in favour of a single token, because it still matches when classes are added.
    """
    candidates_sql = """inline(concat(
        transform(array_distinct(split(class_words, ' ')),
                  word -> struct(1 AS preference, 'token' AS match_kind, word AS class_value)),
        array(struct(2 AS preference, 'exact' AS match_kind, class_words AS class_value)),
        transform(array_distinct(regexp_extract_all(class_words, '(?:^| )([^ -]+-)')),
                  stem -> struct(3 AS preference, 'contains' AS match_kind, stem AS class_value))))"""
    return (
        role_counts.withColumn("class_words", collapse("class_attr"))
        .filter("class_words != ''")
        .selectExpr("*", candidates_sql)
    )
