"""Naive single-machine reference implementations of jobs that SQL cannot express, using the stdlib HTML parser."""

import datetime as dt
import datetime as dt
import re
from collections import Counter, defaultdict
from functools import cached_property
from html.parser import HTMLParser
from types import SimpleNamespace

from tests.support import read_rows

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
SELECTOR_ROLES = ("tile", "name", "price", "weight", "count")


def tidy(text):
    return " ".join(text.split())


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class Element:
    def __init__(self, number, tag, attrs, parent):
        self.number = number
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.content = []

    def text(self):
        return "".join(
            node if isinstance(node, str) else node.text() for node in self.content
        )

    def descendants(self):
        children = (node for node in self.content if not isinstance(node, str))
        return [
            element for child in children for element in (child, *child.descendants())
        ]

    def lineage(self):
        return [self, *self.parent.lineage()] if self.parent else []

    def matches(self, selector):
        if not selector or self.tag != selector["tag"] or "class" not in self.attrs:
            return False
        classes = self.attrs["class"]
        expected = selector["class_value"]
        match_by_kind = {
            "exact": classes.split() == expected.split(),
            "token": expected in classes.split(),
            "contains": expected in classes,
        }
        return match_by_kind[selector["match_kind"]]

    def find(self, selector):
        return [element for element in self.descendants() if element.matches(selector)]

    def value(self, selector):
        value = (
            self.attrs.get(selector["attr_name"])
            if selector["attr_name"]
            else self.text()
        )
        return value and {"keep": str, "trim": str.strip, "collapse": tidy}[
            selector["spacing"]
        ](value)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element(None, None, {}, None)
        self.count = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.current.content[-1]

    def handle_startendtag(self, tag, attrs):
        self.count += 1
        self.current.content.append(
            Element(
                self.count,
                tag,
                {name: value or "" for name, value in attrs},
                self.current,
            )
        )

    def handle_endtag(self, tag):
        self.current = next(
            (
                element.parent
                for element in self.current.lineage()
                if element.tag == tag
            ),
            self.current,
        )

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.content.append(data)


def address(url):
    if not url.startswith(("http://", "https://")) or any(
        char.isspace() for char in url
    ):
        return None, 1
    path, _, query = url.partition("#")[0].partition("?")
    page_values = [
        param.partition("=")[2]
        for param in query.split("&")
        if param.partition("=")[0] == "page"
    ]
    page_no = (
        int(page_values[0])
        if page_values and re.fullmatch("[0-9]{1,9}", page_values[0])
        else 1
    )
    return (path.split("/") + ["", ""])[4] or None, page_no


def parse_bounded_int(digits):
    return int(digits) if digits and len(digits) <= 9 else None


def split_csv(text):
    """Parse CSV text into one list of fields per record, or None for a record with an unterminated quote."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    pos = 0
    while pos < len(text):
        start, fields, at_field_start = pos, [""], True
        while pos < len(text) and not text.startswith(("\n", "\r\n"), pos):
            char, pos = text[pos], pos + 1
            if char == '"' and at_field_start:
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos == len(text):
                        return [*records, None]
                    fields[-1] += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            elif char == ",":
                fields.append("")
            else:
                fields[-1] += char
            at_field_start = char == ","
        if pos > start:
            records.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


class BruteForce:
    """Reference implementation in which each public method returns the expected rows for the job of the same name."""

    def __init__(self, data_dir, landed_by=dt.date.max):
        self._data_dir = data_dir
        self._specs = {
            spec["retailer"]: spec for spec in read_rows(data_dir, "retailer_specs")
        }
        self._requested = {
            (row["retailer"], row["category"])
            for row in read_rows(data_dir, "requested_categories")
        }
        fetches = read_rows(data_dir, "listing_pages")
        self._pages = [
            SimpleNamespace(**row)
            for row in fetches
            if row["fetched_at"].date() <= landed_by
        ]
        self._pages.sort(key=lambda page: (page.fetched_at, page.page_id))
        for page in self._pages:
            page.category, page.page_no = address(page.url)
            page.spec, page.crawl = self._specs.get(page.retailer), (
                page.retailer,
                page.scrape_date,
                page.category,
            )
            page.root = None if page.html is None else TreeBuilder(page.html).root
        requested_pages = (
            page
            for page in self._pages
            if page.spec and (page.retailer, page.category) in self._requested
        )
        self._crawls = group_by(requested_pages, lambda page: page.crawl)
        self._newest = {
            (page.crawl, page.page_no): page for page in self._pages if page.root
        }
        self._declared = {crawl: self._declare(crawl) for crawl in self._crawls}
        self._used = [page for page in self._pages if self._status(page) == "used"]

    def _declare(self, crawl):
        first_page = self._newest.get((crawl, 1))
        spec = self._specs[crawl[0]]
        texts = (
            [element.text() for element in first_page.root.find(spec["count_sel"])]
            if first_page
            else []
        )
        if spec["count_rule"] == "first_digits":
            match = re.search("[0-9]+", text := "".join(texts[:1]))
        else:
            match = re.fullmatch("[0-9]+", text := "".join(texts[-1:]).strip())
        parsed_count = parse_bounded_int(match and match[0])
        count = 1 if parsed_count is None else parsed_count
        return SimpleNamespace(
            first=first_page,
            text=text,
            count=count,
            defaulted=parsed_count is None,
            last_page=count if spec["paged"] else 1,
        )

    def _status(self, page):
        if page.category is None:
            return "bad_url"
        if page.crawl not in self._crawls:
            return "not_requested"
        if page.html is None:
            return "failed"
        if self._newest[page.crawl, page.page_no] is not page:
            return "superseded"
        return (
            "used"
            if 1 <= page.page_no <= self._declared[page.crawl].last_page
            else "out_of_range"
        )

    @staticmethod
    def _extract(page):
        """Return the page's numbered records, or None if a missing attribute invalidates the page."""
        selectors = [
            page.spec[f"{role}_sel"]
            for role in ("name", "price", "weight")
            if page.spec[f"{role}_sel"]
        ]
        if page.spec["assembly"] == "zip":
            columns = [
                [element.value(selector) for element in page.root.find(selector)]
                for selector in selectors
            ]
            if any(None in column for column in columns):
                return None
        else:
            columns = [[] for _ in selectors]
            for tile in page.root.find(page.spec["tile_sel"]):
                for column, selector in zip(columns, selectors):
                    value = next(
                        (element.value(selector) for element in tile.find(selector)),
                        None,
                    )
                    column.append(selector["fallback"] if value is None else value)
        return [
            (position, *fields, None)[:4]
            for position, fields in enumerate(zip(*columns), 1)
        ]

    def _records(self, page):
        return self._extract(page) or []

    def declared_counts(self):
        for crawl, declared in self._declared.items():
            yield *crawl, declared.first and declared.first.page_id, declared.count, declared.defaulted, declared.last_page

    def page_intake(self):
        return [
            (page.page_id, *page.crawl, page.page_no, self._status(page))
            for page in self._pages
        ]

    def crawl_url_plan(self):
        for retailer, date in {page.crawl[:2] for page in self._pages if page.spec}:
            for category in (
                category
                for requested_retailer, category in self._requested
                if requested_retailer == retailer
            ):
                crawl = (retailer, date, category)
                last_page = (
                    self._declared[crawl].last_page if crawl in self._declared else 1
                )
                for page_no in range(1, last_page + 1):
                    url = self._specs[retailer]["url_template"].format(
                        category=category, page=page_no
                    )
                    yield *crawl, page_no, last_page, url

    def missing_pages(self):
        attempts = Counter((*page.crawl, page.page_no) for page in self._pages)
        used_keys = {(*page.crawl, page.page_no) for page in self._used}
        for row in self.crawl_url_plan():
            if row[:4] not in used_keys:
                yield *row, "failed" if attempts[row[:4]] else "not_fetched", attempts[
                    row[:4]
                ]

    def all_retailers_to_lake(self):
        return [
            (page.page_id, position, *page.crawl, *fields)
            for page in self._used
            for position, *fields in self._records(page)
        ]

    def _records_of(self, retailer):
        return [
            row[:2] + row[3:]
            for row in self.all_retailers_to_lake()
            if row[2] == retailer
        ]

    def positional_pages_to_dated_csv(self):
        return self._records_of("ashvane")

    def tile_pages_to_csv(self):
        return [row[:-1] for row in self._records_of("brackmoor")]

    def long_pages_to_csv(self):
        return self._records_of("corvelle")

    def facet_counts(self):
        for page in (
            page
            for page in self._used
            if page.retailer == "ashvane" and page.page_no == 1
        ):
            headings = page.root.find(
                {
                    "tag": "span",
                    "match_kind": "exact",
                    "class_value": "align-left text-capitalize",
                }
            )
            brand_heading_positions = [
                heading.number for heading in headings if heading.text() == " Brand"
            ]
            facets = (
                page.root.find(
                    {
                        "tag": "h6",
                        "match_kind": "token",
                        "class_value": "facet-checkbox",
                    }
                )
                if brand_heading_positions
                else []
            )
            for position, facet in enumerate(facets, 1):
                label = re.sub(r"\([0-9]+\)", "", facet.text())
                kind_and_label = (
                    ("sub_category", label.strip())
                    if facet.number < brand_heading_positions[0]
                    else ("brand", label.rstrip())
                )
                count = parse_bounded_int(
                    "".join(re.findall(r"\(([0-9]+)\)", facet.text())[-1:])
                )
                yield page.page_id, position, page.scrape_date, page.category, *kind_and_label, count

    def facet_dictionary_build(self):
        excluded = {("brand", label) for label in ("Vegan", "Vegetarian", "Giannis")}
        return [
            *({row[4:6] for row in self.facet_counts()} - excluded),
            ("brand", "Gianni's"),
        ]

    def pages_to_clean_products(self):
        brands = [
            label
            for kind, label in self.facet_dictionary_build()
            if kind == "brand" and label
        ]
        for *key, name, price, weight in self.positional_pages_to_dated_csv():
            remaining, clean_name = re.split(r"\d", name)[0], ""
            has_name = bool(remaining)
            while remaining:
                brand_len = max(
                    (len(brand) for brand in brands if remaining.startswith(brand)),
                    default=0,
                )
                clean_name, remaining = (
                    (clean_name, remaining[brand_len:])
                    if brand_len
                    else (clean_name + remaining[0], remaining[1:])
                )
            price_text = price.replace("£", "").strip()
            price = (
                float(price_text)
                if re.fullmatch(
                    r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", price_text
                )
                else None
            )
            price = None if price in (float("inf"), float("-inf")) else price
            quantity = next(map(float, re.findall("[0-9]+", weight)), None)
            unit = next(iter(re.findall(r"[a-zA-Z]+(?!\w)", weight)), None)
            if price is None or quantity is None or price == quantity == 0:
                unit_price = None
            else:
                unit_price = price / quantity if quantity else price * float("inf")
            yield *key, (
                tidy(clean_name) if has_name else None
            ), price, quantity, unit, unit_price

    def html_elements(self):
        for page in self._pages:
            for element in page.root.descendants() if page.root else []:
                enclosing_tiles = (
                    ancestor.number
                    for ancestor in element.lineage()
                    if page.spec and ancestor.matches(page.spec["tile_sel"])
                )
                yield (
                    page.page_id,
                    element.number,
                    element.parent.number,
                    element.number + len(element.descendants()),
                    next(enclosing_tiles, None),
                    element.tag,
                    element.attrs.get("class"),
                    list(element.attrs.items()),
                    "".join(node for node in element.content if isinstance(node, str)),
                )

    def selector_matches(self):
        for page in (page for page in self._pages if page.root and page.spec):
            for role in (role for role in SELECTOR_ROLES if page.spec[f"{role}_sel"]):
                values = [
                    element.value(page.spec[f"{role}_sel"])
                    for element in page.root.find(page.spec[f"{role}_sel"])
                ]
                yield page.page_id, role, len(values), values.count(None), *(
                    (values[0], values[-1]) if values else (None, None)
                )

    def selector_coverage(self):
        match_flags = defaultdict(list)
        for page in (page for page in self._used if page.spec["assembly"] == "tile"):
            for tile in page.root.find(page.spec["tile_sel"]):
                for role in (
                    role for role in SELECTOR_ROLES[1:4] if page.spec[f"{role}_sel"]
                ):
                    selector = page.spec[f"{role}_sel"]
                    first_value = next(
                        (element.value(selector) for element in tile.find(selector)),
                        None,
                    )
                    match_flags[page.retailer, page.scrape_date, role].append(
                        first_value is not None
                    )
        return [
            (*key, len(flags), sum(flags), sum(flags) / len(flags))
            for key, flags in match_flags.items()
        ]

    def site_headings_links(self):
        for page in read_rows(self._data_dir, "pages"):
            elements = TreeBuilder(page["html"] or "").root.descendants()
            heading = next(
                (tidy(element.text()) for element in elements if element.tag == "h1"),
                None,
            )
            links = (
                element
                for element in elements
                if element.tag == "a" and "href" in element.attrs
            )
            for position, link in enumerate(links, 1):
                in_nav = any(ancestor.tag == "nav" for ancestor in link.lineage())
                yield page["page_id"], position, link.attrs["href"], tidy(
                    link.text()
                ), in_nav, heading

    def category_completeness(self):
        records = group_by(self.all_retailers_to_lake(), lambda row: row[2:5])
        for crawl, declared in self._declared.items():
            if not self._specs[crawl[0]]["paged"]:
                scraped_count = len(records[crawl])
                named_count = sum(row[5] != "N/A" for row in records[crawl])
                full_count = (
                    None
                    if declared.defaulted
                    else parse_bounded_int(
                        re.search("[0-9]+(,[0-9]{3})*", declared.text)[0].replace(
                            ",", ""
                        )
                    )
                )
                scraped_ratio = (
                    scraped_count / declared.count if declared.count else None
                )
                yield *crawl, scraped_count, named_count, declared.count, scraped_ratio, full_count, (
                    named_count / full_count if full_count else None
                )

    def page_errors(self):
        for page in self._used:
            records = self._extract(page)
            if not records or "</html>" not in page.html.lower():
                error_type = (
                    "missing_attribute"
                    if records is None
                    else "cut_short" if records else "no_records"
                )
                yield page.page_id, *page.crawl, page.page_no, error_type, len(
                    records or []
                )

    def category_error_policy(self):
        extracted_counts = Counter(row[2:4] for row in self.all_retailers_to_lake())
        for run in {page.crawl[:2] for page in self._pages if page.spec}:
            crawls = [crawl for crawl in self._crawls if crawl[:2] == run]
            started_crawls = (
                crawl
                for crawl in crawls
                if any(page.page_no == 1 for page in self._crawls[crawl])
            )
            failed_categories = [
                crawl[2] for crawl in started_crawls if not self._declared[crawl].first
            ]
            status = (
                {"fail": "failed", "skip": "partial"}[self._specs[run[0]]["on_error"]]
                if failed_categories
                else "ok"
            )
            published_count = 0 if status == "failed" else extracted_counts[run]
            yield *run, len(crawls), len(failed_categories), min(
                failed_categories, default=None
            ), status, extracted_counts[run], published_count

    def zip_misalignment(self):
        for page in (page for page in self._used if page.spec["assembly"] == "zip"):
            counts = {
                role: len(page.root.find(page.spec[f"{role}_sel"]))
                for role in SELECTOR_ROLES[1:4]
            }
            if dropped_count := max(counts.values()) - min(counts.values()):
                yield page.page_id, *page.crawl, *counts.values(), min(
                    counts, key=counts.get
                ), dropped_count

    def layout_drift(self):
        shares, previous_dates = {}, {}
        for run, pages in sorted(
            group_by(
                (page for page in self._pages if page.root), lambda page: page.crawl[:2]
            ).items()
        ):
            signature_counts = Counter()
            for page in pages:
                signature_counts.update(
                    {
                        (element.tag, tidy(element.attrs.get("class", "")))
                        for element in page.root.descendants()
                    }
                )
            shares[run] = {
                signature: count / len(pages)
                for signature, count in signature_counts.items()
                if signature[1]
            }
            previous_date, previous_dates[run[0]] = previous_dates.get(run[0]), run[1]
            for signature in (
                {*shares[run], *shares[run[0], previous_date]} if previous_date else ()
            ):
                old_share = shares[run[0], previous_date].get(signature, 0.0)
                new_share = shares[run].get(signature, 0.0)
                if round(abs(new_share - old_share), 6) >= 0.3:
                    yield *run, *signature, previous_date, old_share, new_share, (
                        "rose" if new_share > old_share else "fell"
                    )

    def repeated_page_content(self):
        names_by_page = {
            page.page_id: {tidy(row[1]) for row in self._records(page)} - {"", "N/A"}
            for page in self._used
        }
        for pages in group_by(
            sorted(self._used, key=lambda page: page.page_no), lambda page: page.crawl
        ).values():
            for index, page in enumerate(pages):
                names = names_by_page[page.page_id]
                for earlier_page in pages[:index] if len(names) >= 2 else ():
                    if 4 * (
                        overlap := len(names & names_by_page[earlier_page.page_id])
                    ) >= 3 * len(names):
                        original = earlier_page.page_id, earlier_page.page_no
                        yield page.page_id, *page.crawl, page.page_no, *original, len(
                            names
                        ), overlap
                        break

    def daily_run_to_alerts(self):
        def build_join_key(retailer, name, weight):
            return retailer, name and tidy(name), weight and tidy(weight)

        def parse_price(text):
            text = "".join(text.split()).lower()
            amount_pattern = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"
            if match := re.fullmatch(f"(?:now)?£?{amount_pattern}(?:each)?", text):
                return float(match[1].replace(",", ""))
            if match := re.fullmatch(f"(0*[1-9][0-9]*)for£{amount_pattern}", text):
                return float(match[2].replace(",", "")) / int(match[1])
            return int(text[:-1]) / 100 if re.fullmatch("[0-9]+p", text) else 0

        catalog = sorted(
            read_rows(self._data_dir, "product_catalog"),
            key=lambda row: row["product_id"],
        )
        product_ids = {
            build_join_key(row["retailer"], row["product_name"], row["weight"]): row[
                "product_id"
            ]
            for row in catalog
        }
        prices = defaultdict(lambda: defaultdict(list))
        matched = set()
        for (
            _,
            _,
            retailer,
            date,
            _,
            name,
            price,
            weight,
        ) in self.all_retailers_to_lake():
            if (
                parse_price(price) > 0
                and (
                    product_id := product_ids.get(
                        build_join_key(retailer, name, weight)
                    )
                )
                is not None
            ):
                prices[retailer, product_id][date].append(parse_price(price))
                matched.add(((retailer, product_id), date))
        for row in read_rows(self._data_dir, "price_history"):
            if 0 < (row["price"] or 0) < float("inf"):
                prices[row["retailer"], row["product_id"]][row["scrape_date"]].append(
                    row["price"]
                )
        for product, date in matched:
            if previous_date := max(
                (other_date for other_date in prices[product] if other_date < date),
                default=None,
            ):
                price = min(prices[product][date])
                previous_price = min(prices[product][previous_date])
                if round(abs(price / previous_price - 1), 6) >= 0.1:
                    yield *product, date, price, previous_date, previous_price

    def scheduled_day_refresh(self):
        revisions = Counter()
        previous_keys = defaultdict(set)
        for landed_date in sorted({page.fetched_at.date() for page in self._pages}):
            snapshot = BruteForce(self._data_dir, landed_date)
            new_fetch_counts = Counter(
                page.crawl[:2]
                for page in snapshot._pages
                if page.spec and page.fetched_at.date() == landed_date
            )
            lake_rows = snapshot.all_retailers_to_lake()
            for run, fetch_count in new_fetch_counts.items():
                record_keys = {row[:2] for row in lake_rows if row[2:4] == run}
                used_count = sum(page.crawl[:2] == run for page in snapshot._used)
                revisions[run] += 1
                change_counts = len(record_keys - previous_keys[run]), len(
                    previous_keys[run] - record_keys
                )
                yield *run, landed_date, revisions[run], fetch_count, used_count, len(
                    record_keys
                ), *change_counts
                previous_keys[run] = record_keys

    def stream_pages_to_lake(self):
        for page in (
            page for page in self._pages if page.root and page.spec and page.category
        ):
            for position, *fields in self._records(page):
                yield page.page_id, position, *page.crawl[
                    :2
                ], page.fetched_at, page.category, page.page_no, *fields

    def stream_fetch_health(self):
        windows = defaultdict(Counter)
        for page in self._pages:
            has_names = (
                page.root and page.spec and page.root.find(page.spec["name_sel"])
            )
            latest_window_start = page.fetched_at.replace(
                minute=page.fetched_at.minute // 15 * 15, second=0, microsecond=0
            )
            for minutes in (0, 15, 30, 45):
                outcome = (
                    "named" if has_names else "nameless" if page.root else "failed"
                )
                windows[
                    page.retailer, latest_window_start - dt.timedelta(minutes=minutes)
                ][outcome] += 1
        for key, counts in windows.items():
            yield *key, counts.total(), counts["failed"], counts[
                "nameless"
            ], 5 * counts["named"] <= 4 * counts.total()

    def stream_crawl_progress(self):
        for crawl, fetches in self._crawls.items():
            last_page = self._declared[crawl].last_page
            landed_pages = group_by(
                (
                    page
                    for page in fetches
                    if page.root and 1 <= page.page_no <= last_page
                ),
                lambda page: page.page_no,
            )
            completed_at = max(
                (pages[0].fetched_at for pages in landed_pages.values()), default=None
            )
            is_complete = len(landed_pages) == last_page
            yield *crawl, last_page, len(landed_pages), len(fetches), is_complete, (
                completed_at if is_complete else None
            )

    @cached_property
    def _uploads(self):
        return self._judge_uploads(on_arrival=False)

    def _judge_uploads(self, on_arrival):
        uploads = sorted(
            read_rows(self._data_dir, "export_files"),
            key=lambda row: (row["uploaded_at"], row["file_id"]),
        )
        latest_by_key = {row["object_key"]: row for row in uploads}
        results = []
        for row in uploads:
            filename_match = re.fullmatch(
                r"(.+)_([0-9]{8})\.csv", row["object_key"].split("/")[-1]
            )
            try:
                run = filename_match[1], dt.date.fromisoformat(filename_match[2])
            except (TypeError, ValueError):
                run = None, None
            records = split_csv(row["csv_text"] or "")
            header = ",".join(sorted(records[0] or [])) if records else ""
            rejection_checks = {
                "bad_key": run[0] is None,
                "replaced": latest_by_key[row["object_key"]] is not row
                and not on_arrival,
                "unreadable": row["csv_text"] is None,
                "empty": not records,
                "bad_header": header
                not in (
                    "category,price,product_name",
                    "category,price,product_name,weight",
                ),
            }
            status = next(
                (reason for reason, applies in rejection_checks.items() if applies),
                "loaded",
            )
            data_rows = records[1:] if status == "loaded" else []
            valid_records = [
                dict(zip(records[0], fields))
                for fields in data_rows
                if fields and len(fields) == len(records[0])
            ]
            results.append(
                (
                    row["file_id"],
                    *run,
                    status,
                    valid_records,
                    len(data_rows) - len(valid_records),
                )
            )
        return results

    def csv_exports_audit(self):
        return [
            (*file_info, len(valid_records), malformed_count)
            for *file_info, valid_records, malformed_count in self._uploads
        ]

    def csv_exports_ingest(self):
        for *file_info, _, valid_records, _ in self._uploads:
            for record in valid_records:
                yield *file_info, *(
                    record.get(name) or None
                    for name in ("product_name", "price", "weight", "category")
                )

    def upload_ledger(self):
        object_keys = {
            row["file_id"]: row["object_key"]
            for row in read_rows(self._data_dir, "export_files")
        }
        current_by_key, daily_totals = {}, {}
        for file_id, retailer, date, status, valid_records, _ in self._judge_uploads(
            on_arrival=True
        ):
            replaces_id, retracted_count = current_by_key.get(
                object_keys[file_id], (None, 0)
            )
            current_by_key[object_keys[file_id]] = file_id, len(valid_records)
            daily_totals[retailer, date] = (
                daily_totals.get((retailer, date), 0)
                + len(valid_records)
                - retracted_count
            )
            yield file_id, retailer, date, status, len(
                valid_records
            ), replaces_id, retracted_count, date and daily_totals[retailer, date]
