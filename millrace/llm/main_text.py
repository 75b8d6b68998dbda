"""Boilerplate removal for web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of text blocks. A decision tree separates article content from boilerplate
(menus, notices, adverts and comments) using the word count and link density of each block and its two
neighbours, plus markup features. The tree is trained on a small table of labelled pages and compiled to a
single SQL expression. Blocks stay in an array column of the page's row, so extraction needs no shuffle and
supports streaming.

Null or empty pages, and pages without an article, yield an empty string. Pages are parsed in full regardless of
length, nesting depth or malformed HTML. Rows are processed independently, so duplicates produce identical
output. Invalid UTF-8 is replaced with U+FFFD.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import array, literal
from millrace.llm.frames import per_text
from millrace.llm.html_blocks import BLOCKS_SCHEMA, extract_text_blocks
from millrace.llm.text_sql import let
from millrace.runtime import materialize

MAX_TRAINING_BLOCKS = 50_000

_MIN_GAIN = 0.002
_MAX_CONTENT_MARK = "array_max(transform(blocks, _other -> if(_other.is_aside, 0, _other.content_mark)))"
# Sum of a block's positional content signals. Precomputed because a tree needs far more data to learn a sum.
_CONTENT_EVIDENCE = """int(_block.in_densest) + int(_block.under_headline) + int(_block.content_mark = 2)
    + int(_block.is_headline) - int(_block.content_mark < _best_mark)"""


def _neighbour_field(offset: int, field: str) -> str:
    return f"coalesce(double(get(blocks, _at + {offset}).{field}), 0)"


# Feature expressions for ``_block``, the element at index ``_at`` of the page's ``blocks`` array.
FEATURES = {
    "n_words": "_block.n_words",
    "link_density": "_block.link_density",
    "previous_n_words": _neighbour_field(-1, "n_words"),
    "previous_link_density": _neighbour_field(-1, "link_density"),
    "next_n_words": _neighbour_field(1, "n_words"),
    "next_link_density": _neighbour_field(1, "link_density"),
    "blocks_after": "least(size(blocks) - 1 - _at, 3)",
    "is_heading": "_block.tag BETWEEN 'h1' AND 'h6'",
    "is_paragraph": "_block.tag IN ('p', 'pre', 'blockquote')",
    "support": f"if(_block.is_aside, -2, {_CONTENT_EVIDENCE})",
    "content_mark": "_block.content_mark",
    "below_best_mark": "_block.content_mark < _best_mark",
    "title_share": "_block.title_share",
    "in_densest": "_block.in_densest",
    "under_headline": "_block.under_headline",
    "is_headline": "_block.is_headline",
    "has_headline": "_has_headline",
    "box_share": "_block.box_share",
    "run_share": "_block.run_share",
    "breaks_since_headline": "_block.breaks_since_headline",
}


def _parse_pages(pages: pa.Array) -> list:
    return [[extract_text_blocks(page or "") for page in pages.to_pylist()]]


def _with_blocks(pages: DataFrame, *keep_cols: str) -> DataFrame:
    parse_udf = per_text(_parse_pages, f"blocks {BLOCKS_SCHEMA}")
    return pages.select(
        *keep_cols,
        parse_udf(F.expr("make_valid_utf8(string(html))"))["blocks"].alias("blocks"),
    )


def _apply_over_blocks(function_name: str, lambda_body: str) -> str:
    page_bindings = {
        "_best_mark": _MAX_CONTENT_MARK,
        "_has_headline": "array_contains(blocks.under_headline, TRUE)",
    }
    return let(
        f"{function_name}(blocks, (_block, _at) -> {lambda_body})", **page_bindings
    )


def extract_block_features(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per block with ``keep_cols``, ``block_no``, ``block_text`` and an array of ``FEATURES`` values."""
    feature_array = array(f"double({feature})" for feature in FEATURES.values())
    block_structs = _apply_over_blocks(
        "transform",
        f"struct(_at AS block_no, _block.text AS block_text, {feature_array} AS features)",
    )
    return _with_blocks(pages, *keep_cols).selectExpr(
        *keep_cols, f"inline({block_structs})"
    )


@dataclass(frozen=True)
class BlockTree:
    """A fitted decision tree that classifies blocks as main text or boilerplate.

    Each node is a boolean prediction or a ``(feature name, threshold, left, right)`` split, where values less
    than or equal to the threshold go left.
    """

    root: bool | tuple

    def condition(self) -> str:
        """Return a SQL predicate that is true for main-text blocks."""

        def to_sql(node: bool | tuple) -> str:
            if isinstance(node, bool):
                return literal(node)
            feature, threshold, left, right = node
            return f"if(double({FEATURES[feature]}) <= {literal(threshold)}, {to_sql(left)}, {to_sql(right)})"

        return to_sql(self.root)


def _parse_tree_node(lines: Iterator[str]) -> bool | tuple:
    """Parse the next subtree from the lines of an MLlib ``toDebugString``."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.partition("Predict:")[2]) > 0
    left = _parse_tree_node(lines)
    _ = next(lines)
    right = _parse_tree_node(lines)
    return list(FEATURES)[int(split[1])], float(split[2]), left, right


def fit_block_tree(
    labelled_pages: DataFrame,
    max_training_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 12,
    min_leaf_blocks: int = 12,
) -> BlockTree:
    """Train a block classifier on pages with ``html`` and their known main ``text``.

    A block is labelled positive if it equals a line of ``text``. Up to ``max_training_blocks`` blocks are sampled by
    content hash, and longer blocks get a higher weight. Pages with null text are skipped. Raises ``ValueError``
    unless the sample contains both classes.
    """
    pages = labelled_pages.filter("text IS NOT NULL").selectExpr(
        "html", r"split(text, '\n') AS lines"
    )
    blocks = extract_block_features(pages, "lines").selectExpr(
        "xxhash64(block_text, features) AS draw",
        "features",
        "double(array_contains(lines, block_text)) AS label",
        "double(ceil(sqrt(features[0]))) AS weight",
    )
    sample = materialize(
        blocks.orderBy("draw").limit(max_training_blocks), "labelled-blocks"
    )
    if sample.select("label").distinct().count() < 2:
        raise ValueError(
            "The labelled pages need blocks both inside and outside their main texts"
        )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_blocks,
        minInfoGain=_MIN_GAIN,
        weightCol="weight",
        seed=0,
    )
    model = classifier.fit(
        sample.coalesce(1).withColumn("features", array_to_vector("features"))
    )
    return BlockTree(_parse_tree_node(iter(model.toDebugString.splitlines()[1:])))


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one block per line) and its length in ``n_chars``."""
    text_expr = (
        rf"array_join({_apply_over_blocks('filter', tree.condition())}.text, '\n')"
    )
    extracted = _with_blocks(pages, "page_id", "url").selectExpr(
        "page_id", "url", f"{text_expr} AS text"
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")
