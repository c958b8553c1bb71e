"""Extract the main text of web pages using wrapper induction, with one wrapper learned from each host's pages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import require_columns
from spendcast.llm.html_trees import parse
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep
from spendcast.llm.wrappers import Slot, extract_main_blocks, merge, build_outline

FAN_IN = 64

# Wrappers above this size are not replicated to every page of their host. Each page gets only the slots it can match.
WHOLE_WRAPPER_BYTES = 32 << 10

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def induce_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return a materialized table of `host` and `wrapper` (JSON). Each host's pages are deduplicated by outline.

    Only outlines, which replace text with hashes, are shuffled. A tree aggregation merges about `fan_in` at a time,
    spreading large hosts across many tasks. The merge order depends on content and is independent of partitioning.
    """
    require_columns(pages.columns, ("url", "html"), "the pages")
    if fan_in < 2:
        raise ValueError("the fan-in must be at least 2")
    host_pages = pages.select(extract_host(F.col("url")).alias("host"), "html").dropna()
    outlines = host_pages.select(
        "host", F.arrow_udf(_build_outlines, "string")("html").alias("wrapper")
    )
    merge_expr = F.udf(_merge_all, "string", useArrow=True)(
        F.sort_array(F.collect_list("wrapper"))
    ).alias("wrapper")
    with ScratchSpace() as scratch:
        outlines = scratch.store(outlines.distinct(), "page-outlines")
        bucket_counts = scratch.store(
            outlines.groupBy("host").agg(F.ceil(F.count("*") / fan_in).alias("lots")),
            "host-lots",
        )
        level = outlines.join(
            broadcast_if_small(bucket_counts, F.octet_length("host")), "host"
        )
        # Repartition to avoid skew: a shuffle join puts each host in one partition, and groupBy would not split it.
        level = level.withColumn(
            "lot", F.pmod(F.xxhash64("wrapper"), F.col("lots"))
        ).repartition("host", "lot")
        max_bucket = (bucket_counts.agg(F.max("lots")).first()[0] or 1) - 1
        while max_bucket:
            level = (
                level.groupBy("host", "lot")
                .agg(merge_expr)
                .withColumn("lot", F.floor(F.col("lot") / fan_in))
            )
            max_bucket //= fan_in
        return keep(level.groupBy("host").agg(merge_expr), "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text`, one block per line, for each input row.

    `wrappers` may come from an earlier crawl; by default they are induced from `pages`. Elements marked up as
    boilerplate (menus, ads, comments, etc.) are dropped even if they vary between pages. A page with no host, or the
    only page of its host, falls back to its own structure. Null or empty HTML yields empty text, and malformed HTML
    is parsed on a best-effort basis. Duplicate rows get identical text, empty input yields no rows, and other
    columns are ignored.
    """
    require_columns(pages.columns, ("page_id", "url", "html"), "the pages")
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    host_bytes = F.octet_length("host")
    wrapper_bytes = F.octet_length("wrapper")
    is_large = wrapper_bytes > WHOLE_WRAPPER_BYTES
    small_wrappers = broadcast_if_small(
        wrappers.filter(~is_large), host_bytes + wrapper_bytes
    )
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        joined = host_pages.join(small_wrappers, "host", "left")
    else:
        large_hosts = broadcast_if_small(large_wrappers.select("host"), host_bytes)
        joined_by_slot = _with_reachable_slots(
            host_pages.join(large_hosts, "host", "left_semi"), large_wrappers
        )
        joined_by_host = host_pages.join(large_hosts, "host", "left_anti").join(
            small_wrappers, "host", "left"
        )
        joined = joined_by_slot.union(joined_by_host.select(joined_by_slot.columns))
    return joined.select(
        "page_id",
        "url",
        F.arrow_udf(_extract_main_text_batch, "string")("html", "wrapper").alias(
            "text"
        ),
    )


def _with_reachable_slots(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its host's wrapper, pruned to the page's paths. Pruning does not affect alignment."""
    join_keys = ["host", "page_key"]
    pages = pages.withColumn(
        "page_key", F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256))
    )
    paths = F.explode(F.arrow_udf(_extract_paths, "array<string>")("html")).alias(
        "path"
    )
    slot_rows = F.inline(
        F.arrow_udf(
            _wrappers_to_slot_rows,
            "array<struct<path string, number int, record string>>",
        )("wrapper")
    )
    records = F.array_join(
        F.sort_array(F.collect_set(F.struct("number", "record"))).record, ","
    )
    with ScratchSpace() as scratch:
        page_paths = scratch.store(pages.select(*join_keys, paths), "page-paths")
        slots = scratch.store(wrappers.select("host", slot_rows), "wrapper-slots")
        slots = broadcast_if_small(
            slots, F.octet_length("host") + F.octet_length("record")
        )
        wrapper = F.concat(F.lit("["), records, F.lit("]")).alias("wrapper")
        page_wrappers = keep(
            page_paths.join(slots, ["host", "path"]).groupBy(*join_keys).agg(wrapper),
            "page-wrappers",
        )
    row_bytes = F.octet_length("host") + F.octet_length("wrapper")
    return pages.join(
        broadcast_if_small(page_wrappers, row_bytes), join_keys, "left"
    ).drop("page_key")


def _extract_paths(pages: pa.Array) -> pa.Array:
    paths = [
        sorted(set(build_outline(parse(html.as_py() or "")).paths())) for html in pages
    ]
    return pa.array(paths, pa.list_(pa.string()))


def _wrappers_to_slot_rows(wrappers: pa.Array) -> pa.Array:
    def to_rows(root: Slot) -> list[tuple[str, int, str]]:
        slots = zip(root.paths(), root.records(), strict=True)
        return [
            (path, index, json.dumps(record))
            for index, (path, record) in enumerate(slots)
        ]

    row_type = pa.struct(
        {"path": pa.string(), "number": pa.int32(), "record": pa.string()}
    )
    return pa.array(
        [to_rows(Slot.loads(wrapper.as_py())) for wrapper in wrappers],
        pa.list_(row_type),
    )


def _build_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [build_outline(parse(html.as_py())).dumps() for html in pages], pa.string()
    )


def _merge_all(wrappers: Sequence[str]) -> str:
    return reduce(merge, map(Slot.loads, wrappers)).dumps()


def _extract_main_text_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    encoded = wrappers.dictionary_encode()
    wrappers_by_code = {
        code: Slot.loads(wrapper.as_py())
        for code, wrapper in enumerate(encoded.dictionary)
    }
    texts = [
        "\n".join(
            extract_main_blocks(parse(html.as_py() or ""), wrappers_by_code.get(code))
        )
        for html, code in zip(pages, encoded.indices.to_pylist(), strict=True)
    ]
    return pa.array(texts, pa.string())
