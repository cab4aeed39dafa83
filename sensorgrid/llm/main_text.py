"""Extract article text from web pages using wrappers inferred from all pages of the same host.

A single page is weak evidence of which text is the main content. For each node in a host's template, a wrapper (see
`wrappers`) records the average text length, the link density and whether the text varies between pages. The article is
the node with the most variable non-link text, even on pages where a comment or an advert happens to be longer.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sensorgrid.llm.article import MIN_OCCURRENCES, extract_article_blocks
from sensorgrid.llm.corpus import to_valid_utf8
from sensorgrid.llm.html_terms import extract_element_names, parse_page, wrapper_names
from sensorgrid.llm.url_filter import extract_host
from sensorgrid.llm.words import compute_slice_bounds
from sensorgrid.llm.wrappers import FrozenTerm, Term, generalise
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import checkpoint, materialize

_WRAPPER_SCHEMA = "host string, part long, wrapper string, n_terms long, n_chars long"
_ARTICLE_SCHEMA = "page_id long, url string, text string"
_BATCH_BYTES = 2**20
# Parsed pages are many times larger than their HTML, so a task parses about this much HTML at a time.
_MAX_PARSED_BYTES = 8 * 2**20
# Minimum amount of text per split when distributing the pages of a host with a large wrapper.
_CHARS_PER_SPLIT = 2**18
# Partitions per level of the tree aggregation that merges a host's layouts, so no task processes all of a large host.
_MERGE_PARTITION_COUNTS = (4096, 64, 1)
# A class or id belongs to the template if it is on the first fraction of a host's pages, or on the second fraction and
# at least MIN_OCCURRENCES pages.
_SURE_SHARE, _LEAST_SHARE = 0.05, 0.001


def infer_wrappers(pages: DataFrame, max_terms: int = 600) -> DataFrame:
    """Infer a ``wrapper`` and a split count (``shares``) for each ``host`` in `pages` (``url``, ``html``).

    Pages with the same layout are pre-aggregated map-side, and each wrapper covers every layout of its host. Elements
    with page-specific names, such as anchors, are identified by tag, so wrapper size does not grow with the page count.
    Wrappers can be read with `Term.from_json`. One with at most `max_terms` terms is joined to every page and has null
    ``shares``. For a larger one, the host's pages are divided into ``shares`` splits, each with one copy of the
    wrapper. Both strategies produce the same articles.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("host", "parent"))
        return _to_record_batches(
            (host, parent, _merge_wrappers(group_rows))
            for (host, parent), group_rows in groups
        )

    host_pages = pages.select(
        extract_host(col("url")).alias("host"), to_valid_utf8("html")
    ).filter(col("host") != "")
    wrappers = (
        _build_template_name_lookup(host_pages)
        .attach(host_pages, ["host"], "left")
        .mapInArrow(_summarise_layouts, _WRAPPER_SCHEMA)
    )
    for n_partitions in _MERGE_PARTITION_COUNTS:
        partitioned = wrappers.withColumn(
            "parent", col("part") % n_partitions
        ).repartition("host", "parent")
        wrappers = partitioned.sortWithinPartitions(
            "host", "parent", "part"
        ).mapInArrow(merge_partition, _WRAPPER_SCHEMA)
    # Each split holds at least as much text as its wrapper copy, so replication cost is at most linear in the input.
    n_splits = (
        floor(col("n_chars") / greatest(octet_length("wrapper"), lit(_CHARS_PER_SPLIT)))
        + 1
    )
    return wrappers.select(
        "host", "wrapper", when(col("n_terms") > max_terms, n_splits).alias("shares")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return the id, URL and article ``text`` (one block per line) of each page (``page_id``, ``url``, ``html``).

    If `wrappers` is not given, it is inferred from `pages`. A page whose host has no wrapper, such as one with a null
    URL, is used as its own wrapper. Null or empty HTML, or a page without an article, yields an empty text. Ties
    between candidate nodes go to the first. Duplicate rows each get a result, and other columns are ignored.
    """
    host_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        extract_host(col("url")).alias("host"),
        to_valid_utf8("html"),
    )
    wrappers = checkpoint(infer_wrappers(pages) if wrappers is None else wrappers)
    is_small = col("shares").isNull()
    wrapper_lookup = Lookup.of(
        wrappers.select(
            "host", when(is_small, col("wrapper")).alias("wrapper"), "shares"
        )
    )
    host_pages = wrapper_lookup.attach(host_pages, ["host"], "left")
    articles = host_pages.filter(is_small).mapInArrow(
        _extract_with_joined_wrappers, _ARTICLE_SCHEMA
    )
    large_wrappers = wrappers.filter(~is_small)
    if large_wrappers.isEmpty():
        return articles

    replicated_wrappers = large_wrappers.select(
        "host", "wrapper", explode(sequence(lit(0), col("shares") - 1)).alias("share")
    )
    interleaved = (
        host_pages.filter(~is_small)
        .withColumn("share", pmod(xxhash64("page_id", "url"), "shares"))
        .unionByName(replicated_wrappers, allowMissingColumns=True)
        .repartition("host", "share")
        .sortWithinPartitions("host", col("wrapper").isNull())
    )
    return articles.unionByName(
        interleaved.mapInArrow(_extract_with_interleaved_wrappers, _ARTICLE_SCHEMA)
    )


def _build_template_name_lookup(host_pages: DataFrame) -> Lookup:
    """Build a lookup of space-separated template element ``names`` for each ``host`` that also has rare names."""

    def count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch["host"].tolist(), batch["html"])
            # Add the empty name to every page, so that its count is the host's page count.
            name_counts = Counter(
                (host, name)
                for host, html in pages
                for name in extract_element_names(html.as_py()) | {""}
            )
            yield pa.record_batch(
                [*map(list, zip(*name_counts)), list(name_counts.values())],
                ["host", "name", "n"],
            )

    partial_counts = host_pages.mapInArrow(
        count_names, "host string, name string, n long"
    )
    counts = materialize(
        partial_counts.groupBy("host", "name").agg(F.sum("n").alias("n"))
    )
    n_pages = F.max("n")
    min_count = least(
        n_pages * _SURE_SHARE, greatest(n_pages * _LEAST_SHARE, lit(MIN_OCCURRENCES))
    ).alias("needed")
    hosts_with_rare_names = Lookup.of(
        counts.groupBy("host")
        .agg(min_count, F.min("n").alias("rarest"))
        .filter("rarest < needed")
    )
    frequent_names = hosts_with_rare_names.attach(counts, ["host"]).filter(
        "n >= needed"
    )
    return Lookup.of(
        frequent_names.groupBy("host").agg(
            array_join(collect_list("name"), " ").alias("names")
        )
    )


def _summarise_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pages of any size by host and layout."""
    for batch in batches:
        for row_slice in compute_slice_bounds(batch["html"], _MAX_PARSED_BYTES):
            layouts: dict[tuple[str, str], Term] = {}
            names_by_host: dict[str, set[str]] = {}
            for host, html, names in zip(
                batch["host"][row_slice].tolist(),
                batch["html"][row_slice],
                batch["names"][row_slice],
            ):
                if names.is_valid and host not in names_by_host:
                    names_by_host[host] = set(names.as_py().split())
                page = parse_page(html.as_py(), names_by_host.get(host))
                layout_term = layouts.setdefault(
                    (host, page.expression(slots=False)), page
                )
                if layout_term is not page:
                    generalise(layout_term, page)
            yield from _to_record_batches(
                (host, zlib.crc32(layout.encode()), term)
                for (host, layout), term in layouts.items()
            )


def _extract_with_joined_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract articles from page rows that each include their wrapper."""
    for batch in batches:
        texts = [""] * batch.num_rows
        wrappers = batch["wrapper"].dictionary_encode("encode")
        by_wrapper = sorted(zip(wrappers.indices.tolist(), range(batch.num_rows)))
        for code, rows in groupby(by_wrapper, itemgetter(0)):
            wrapper_json = wrappers.dictionary[code].as_py()
            wrapper = wrapper_json and FrozenTerm.from_json(wrapper_json)
            for _, row in rows:
                texts[row] = _extract_article_text(batch["html"][row], wrapper)
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_with_interleaved_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract articles from sorted rows in which each host's wrapper row precedes its pages."""
    current_host = wrapper = None
    for batch in batches:
        texts = []
        for host, wrapper_json, html in zip(
            batch["host"].tolist(), batch["wrapper"], batch["html"]
        ):
            if not wrapper_json.is_valid:
                texts.append(_extract_article_text(html, wrapper))
            elif host != current_host:
                current_host = host
                wrapper = FrozenTerm.from_json(wrapper_json.as_py())
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))


def _extract_article_text(html: pa.StringScalar, wrapper: Term | None) -> str:
    page = parse_page(html.as_py(), wrapper.derived(wrapper_names) if wrapper else None)
    return "\n".join(extract_article_blocks(page, wrapper))


def _merge_wrappers(rows: Iterable[dict]) -> Term:
    """Merge the rows of each ``part``, then align the results in ``part`` order so partitioning has no effect."""
    wrapper = None
    for _, part_rows in groupby(rows, itemgetter("part")):
        terms = (Term.from_json(row["wrapper"]) for row in part_rows)
        part_wrapper = next(terms)
        for term in terms:
            generalise(part_wrapper, term)
        if wrapper is None:
            wrapper = part_wrapper
        else:
            generalise(wrapper, part_wrapper)
    return wrapper


def _to_record_batches(
    wrappers: Iterable[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for host, part, term in wrappers:
        wrapper_json = term.to_json()
        rows.append(
            {
                "host": host,
                "part": part,
                "wrapper": wrapper_json,
                "n_terms": term.size(),
                "n_chars": term.chars,
            }
        )
        buffered_bytes += len(wrapper_json)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
