"""Extract the main text of web pages using per-host wrapper induction.

Each page is parsed once, before the shuffle, so scripts, styles and markup are never shuffled. The
parsed trees are repartitioned by host, and large hosts are salted across multiple tasks. Each task
streams its trees in single-host batches, inducing a wrapper from all pages in a batch and applying
it to that batch, so memory use does not grow with the size of a host.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from milepost.functions.values import row_hash
from milepost.llm.frames import add_text_columns, sanitize_text
from milepost.llm.html_tree import serialize_tree, parse_page, deserialize_tree
from milepost.llm.wrappers import extract_content_blocks

PAGES_PER_BATCH = 48
_MAX_BATCH_CHARS = 16 << 20
# Approximate memory cost of one tree node, in characters.
_NODE_CHARS = 100
# The shard size is at least the page count divided by this, which caps the number of split hosts.
_MAX_SPLIT_HOSTS = 200_000
_BLOCK_SEPARATOR = "\n\n"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Return the ID, URL and main ``text`` of each page, with site boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null or empty HTML produces empty text, and page length is unlimited.
    A page with no host, or the only page on its host, is extracted from its own markup alone.
    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.

    Args:
        cohort_pages: Approximate number of pages from the same host to align in one batch.
    """
    url = col(url_column)
    input_df = pages.select(id_column, url, _host_key(url), sanitize_text(html_column))
    input_df = input_df.toDF("id", "url", "host", "html")

    pages_per_shard = max(cohort_pages, pages.count() // _MAX_SPLIT_HOSTS + 1)
    large_hosts_df = (
        input_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(floor(count("*") / pages_per_shard).alias("n_shards"))
        .filter("n_shards > 1")
    )
    # Salt with a row hash so that batches are the same regardless of input partitioning.
    salt = expr("IF(host IS NULL, draw, pmod(draw, coalesce(n_shards, 1)))")
    sharded_df = (
        input_df.withColumn("draw", row_hash(input_df.schema))
        .join(broadcast(large_hosts_df), "host", "left")
        .withColumn("shard", xxhash64("host", salt))
    )
    sorted_df = (
        add_text_columns(sharded_df, "html", _parse_and_serialize_pages, "tree binary")
        .repartition("shard")
        .sortWithinPartitions("shard", "draw")
        .select("id", "url", "tree", "shard")
    )
    extracted_df = sorted_df.mapInArrow(
        partial(_extract_partition, cohort_pages=cohort_pages),
        input_df.select("id", "url", col("html").alias("text")).schema.toNullable(),
    )
    return extracted_df.toDF(id_column, url_column, "text")


def _host_key(url: Column) -> Column:
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return when(host != "", xxhash64(host))


def _parse_and_serialize_pages(pages: pa.Array) -> list[list[bytes]]:
    return [[serialize_tree(parse_page(page)) for page in pages.to_pylist()]]


def _extract_partition(
    batches: Iterable[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, shard in itertools.groupby(rows, key=lambda row: row[-1].as_py()):
        pages = (
            (page_id, url, deserialize_tree(tree.as_py()))
            for page_id, url, tree, _ in shard
        )
        for page_batch in _batch_pages(pages, cohort_pages):
            ids, urls, trees = zip(*page_batch)
            texts = map(_BLOCK_SEPARATOR.join, extract_content_blocks(trees))
            columns = [
                pa.array(ids, ids[0].type),
                pa.array(urls, urls[0].type),
                pa.array(texts),
            ]
            yield pa.record_batch(columns, ["id", "url", "text"])


def _batch_pages(pages: Iterable[tuple], batch_size: int) -> Iterator[list[tuple]]:
    """Yield batches bounded by page count and estimated size.

    The last batch includes the remainder, which avoids a tiny trailing batch.
    """

    def estimate_size(page: tuple) -> int:
        return page[-1].n_chars + _NODE_CHARS * page[-1].n_nodes

    pending, n_chars = [], 0
    for page in pages:
        pending.append(page)
        n_chars += estimate_size(page)
        if len(pending) == 2 * batch_size or n_chars > _MAX_BATCH_CHARS:
            midpoint = (len(pending) + 1) // 2
            yield pending[:midpoint]
            pending = pending[midpoint:]
            n_chars = sum(map(estimate_size, pending))
    if pending:
        yield pending
