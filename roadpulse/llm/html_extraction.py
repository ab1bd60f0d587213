"""Extract the main text of web pages using a wrapper inferred from all pages of each host."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
)

from roadpulse.llm.frames import (
    coalesce_batches,
    map_texts,
    use_small_batches,
    sanitize_utf8,
)
from roadpulse.llm.html_article import Slot, extract_article_text
from roadpulse.llm.html_tokens import parse_page
from roadpulse.llm.html_wrappers import Term
from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint

MERGE_SALTS = 64
PAGES_BETWEEN_TRIMS = 32
WRAPPER_BATCH_SIZE = 128
SLICE_BYTES = 4 << 20

_WRAPPER_SCHEMA = "host string, wrapper string"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, main `text` and `n_chars` for each (`page_id`, `url`, `html`) row.

    The article is the part of the host's wrapper whose prose varies most across pages. Static text,
    link lists, repeated records and anything the markup labels as a menu, ad, notice or comment are
    removed. HTML entities are decoded, whitespace is collapsed, and each block becomes one line.
    `wrappers` may come from an earlier run of `infer_wrappers`. Where a page has no wrapper or does
    not match it, one is inferred from that page alone.

    Null, empty and textless pages yield an empty string. Long pages are not truncated, and
    malformed markup is repaired. Pages with a null or hostless URL are grouped as one host. Ties
    between candidates go to the first. Duplicate rows are preserved. Empty input returns an empty
    result. Other columns are ignored, regardless of their names.
    """

    def make_extractor() -> Callable[[pa.Array, pa.Array], pa.Array]:
        load = lru_cache(WRAPPER_BATCH_SIZE)(
            lambda raw: raw and Slot(Term.from_json(raw))
        )

        def extract_batch(html_pages: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
            pairs = zip(html_pages.to_pylist(), wrapper_jsons)
            texts = [
                extract_article_text(parse_page(page), load(raw.as_py()))
                for page, raw in pairs
            ]
            return pa.array(texts, pa.string())

        return extract_batch

    wrappers = (
        infer_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    joined = lookup_join(
        pages.select("page_id", "url", *_host_and_html()), wrappers, ["host"]
    )
    text = map_texts(make_extractor, "string", SLICE_BYTES)("html", "wrapper")
    extracted = joined.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host`, serialized as JSON for `Term.from_json`.

    Pages are aligned within their input partitions. Only partial wrappers are shuffled, and they
    are merged in two stages with salting, so that no single task gets all of a large host.
    """
    use_small_batches(pages.sparkSession)
    partial_wrappers = pages.select(*_host_and_html()).mapInArrow(
        _align_pages, _WRAPPER_SCHEMA
    )
    salted = partial_wrappers.withColumn("salt", spark_partition_id() % MERGE_SALTS)
    return checkpoint(_merge_wrappers(_merge_wrappers(salted, "host", "salt"), "host"))


def _host_and_html() -> list[Column]:
    host = regexp_extract(
        lower(sanitize_utf8("url")), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    columns = {"host": host, "html": sanitize_utf8("html")}
    return [coalesce(expr, lit("")).alias(name) for name, expr in columns.items()]


def _align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def align_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hosts = batch["host"].to_pylist()
        html_pages = batch["html"]
        sorted_indices = sorted(range(len(hosts)), key=hosts.__getitem__)
        for host, indices in groupby(sorted_indices, hosts.__getitem__):
            wrapper = Term()
            for chunk in batched(indices, PAGES_BETWEEN_TRIMS):
                for index in chunk:
                    wrapper.absorb([parse_page(html_pages[index].as_py())])
                wrapper.trim()
            yield _wrapper_row(host, wrapper)

    return coalesce_batches(
        (row for batch in batches for row in align_batch(batch)), WRAPPER_BATCH_SIZE
    )


def _merge_wrappers(wrappers: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition and merge in a streaming pass, producing one wrapper per host per partition."""

    def merge_group(rows: Iterable[tuple[str, pa.Scalar]]) -> Term:
        terms = (Term.from_json(wrapper_json.as_py()) for _, wrapper_json in rows)
        return reduce(lambda acc, term: acc.merge(term).trim(), terms)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for b in batches for row in zip(b["host"].to_pylist(), b["wrapper"])
        )
        merged = (
            _wrapper_row(host, merge_group(group))
            for host, group in groupby(rows, itemgetter(0))
        )
        return coalesce_batches(merged, WRAPPER_BATCH_SIZE)

    partitioned = wrappers.repartition(*partition_keys).sortWithinPartitions("host")
    return partitioned.mapInArrow(merge_partition, _WRAPPER_SCHEMA)


def _wrapper_row(host: str, wrapper: Term) -> pa.RecordBatch:
    return pa.record_batch({"host": [host], "wrapper": [wrapper.to_json()]})
