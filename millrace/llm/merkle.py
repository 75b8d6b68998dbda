"""Build a Merkle manifest of a corpus, with an inclusion proof for every document.

All digests are SHA-256 in lower-case hex and are concatenated as hex strings. A row's *leaf* is the hash of its
fields, each serialized as ``-`` if null and as ``<byte length>:<value>`` otherwise. Within a group, such as a
language, leaves are sorted by doc_id. Nodes are hashed in pairs, level by level, until only the group's
*subroot* remains; an unpaired last node is hashed on its own. The subroots, sorted by group, are combined the
same way into the *root*. Any single document can be verified against a trusted root.

Proofs are built by pointer jumping. Each node starts with a one-step path *segment* to its parent: its sibling
and which side that sibling is on. Each self-join appends the segment of the ancestor where the current segment
ends, doubling its length, so any realistic tree needs at most six joins. Nodes that no leaf will reference
again are dropped after each join, and heavily referenced ancestors are salted to avoid skew.

Null forms its own group and sorts first, as does a null doc_id within its group. Rows with the same doc_id are
ordered by leaf hash, and duplicate rows each get their own position and proof. Unlike the rest of this package,
null text is distinct from empty text. An empty table has no proofs and no root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql import columns, literal, quoted, struct
from millrace.llm.frames import broadcast_if_small, settle
from millrace.runtime import create_small_dataframe, repartition_small_scan
from millrace.sources.store import get_current_version_path, publish, make_table_writer

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# In each pass, tasks hash chunks of 2 ** LEVELS_PER_PASS consecutive nodes up to their common ancestor.
LEVELS_PER_PASS = 10

_NODE_COLUMNS = ("tree", "width", "height", "level", "position")
# Columns that are populated once a segment reaches the root.
_ROOT_COLUMNS = ("subroot", "root")


def leaf_hash(fields: Sequence[str] = FIELDS) -> str:
    """Return a SQL expression for a row's leaf hash."""
    string_fields = (f"string({quoted(name)})" for name in fields)
    serialized = (
        f"coalesce(concat(octet_length({field}), ':', {field}), '-')"
        for field in string_fields
    )
    return f"sha2(concat({', '.join(serialized)}), 256)"


def _to_hex(digest: str) -> str:
    return f"lower(hex({digest}))"


def root_from_proof(leaf: str) -> str:
    """Return a SQL expression that recomputes the root from ``leaf`` and the row's ``siblings`` and ``sides``."""
    steps = f"transform(siblings, (_sibling, _at) -> struct({_to_hex('_sibling')} AS other, _at + 1 AS number))"
    pair = "if(substr(sides, _step.number, 1) = 'L', _step.other || _node, _node || _step.other)"
    return f"aggregate({steps}, {leaf}, (_node, _step) -> sha2({pair}, 256))"


def proof_digest() -> str:
    """Return a SQL expression that hashes a row's concatenated siblings, in leaf-to-root order."""
    return f"sha2(array_join(transform(siblings, _sibling -> {_to_hex('_sibling')}), ''), 256)"


def _assign_leaf_positions(leaves: DataFrame, *order_by: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, and that tree's ``width`` and ``height``.

    ``leaves`` must be file-backed. Rows are range-partitioned, sorted and materialized, so the window functions
    only process one count per tree and partition.
    """
    sort_keys = "tree", *order_by, "arrival"
    ordered = leaves.selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS arrival"
    ).orderBy(*sort_keys)
    numbered = ordered.selectExpr(
        "* EXCEPT (arrival)",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    numbered = settle(numbered, "sorted-leaves")
    partition_offsets = (
        numbered.groupBy("tree", "part")
        .agg(*columns(n="count(*)", first="min(serial)"))
        .selectExpr(
            "tree",
            "part",
            "sum(n) OVER (PARTITION BY tree ORDER BY part) - n - first AS shift",
            "sum(n) OVER (PARTITION BY tree) AS width",
        )
    )
    return numbered.join(partition_offsets, ["tree", "part"]).selectExpr(
        *leaves.columns,
        "width",
        "if(width = 1, 0, length(bin(width - 1))) AS height",
        "0 AS level",
        "serial + shift AS position",
    )


def _build_levels(base_nodes: DataFrame, n_levels: int) -> DataFrame:
    """Return the base nodes and up to ``n_levels`` levels of ancestors, flagging the highest level ``is_summit``."""
    chunks = base_nodes.groupBy(
        "tree",
        "width",
        "height",
        "level",
        *columns(run=f"shiftright(position, {n_levels})"),
    ).agg(*columns(members="sort_array(collect_list(struct(position, hash, owner)))"))
    child_hashes = "element_at(_levels, -1)"
    parent_hash = (
        f"sha2({child_hashes}[_at] || coalesce(get({child_hashes}, _at + 1), ''), 256)"
    )
    with_parent_level = f"array_append(_levels, transform(sequence(0, size({child_hashes}) - 1, 2), _at -> {parent_hash}))"
    levels = f"""aggregate(array_repeat(0, least({n_levels}, height - level)),
        CAST(array(members.hash) AS array<array<string>>), (_levels, _step) -> {with_parent_level})"""
    node_struct = struct(
        {
            "position": f"shiftleft(run, {n_levels} - rise) + _at",
            "hash": "_hash",
            "sibling": "unhex(coalesce(get(hashes, _at ^ 1), ''))",
            "owner": "get(owners, _at)",
        }
    )
    return (
        chunks.selectExpr(
            "* EXCEPT (members)",
            "members.owner AS owners",
            f"posexplode({levels}) AS (rise, hashes)",
        )
        .selectExpr("* EXCEPT (owners)", "if(rise = 0, owners, NULL) AS owners")
        .selectExpr(
            "tree",
            "width",
            "height",
            "level + rise AS level",
            f"rise = least({n_levels}, height - level) AS is_summit",
            f"inline(transform(hashes, (_hash, _at) -> {node_struct}))",
        )
    )


@dataclass(frozen=True)
class _Forest:
    """Materialized Merkle trees: their non-root ``nodes``, their roots (``tops``) and the maximum ``height``."""

    nodes: DataFrame
    tops: DataFrame
    height: int

    @classmethod
    def grow(cls, leaves: DataFrame, levels_per_pass: int) -> "_Forest":
        """Build one Merkle tree per ``tree`` value from materialized leaves, ordered by ``owner`` and ``hash``."""
        passes = [
            settle(
                _build_levels(
                    _assign_leaf_positions(leaves, "owner", "hash"), levels_per_pass
                ),
                "merkle-nodes",
            )
        ]
        height = passes[0].selectExpr("coalesce(max(height), 0)").first()[0]
        while len(passes) * levels_per_pass < height:
            frontier = passes[-1].filter("is_summit AND level < height")
            passes.append(
                settle(_build_levels(frontier, levels_per_pass), "merkle-nodes")
            )
        all_nodes = reduce(DataFrame.union, passes)
        return cls(
            all_nodes.filter("NOT is_summit"),
            all_nodes.filter("level = height"),
            height,
        )

    def paths(self, root_segments: DataFrame) -> DataFrame:
        """Return each leaf's ``owner``, ``hash`` and full proof path.

        ``root_segments`` holds the root of each tree with its path to the overall root.
        """
        segments = self.nodes.selectExpr(
            *_NODE_COLUMNS,
            "owner",
            "if(level = 0, unhex(hash), NULL) AS hash",
            "array(sibling) AS siblings",
            "if(position % 2 = 1, 'L', 'R') AS sides",
        ).unionByName(
            root_segments.select(
                *_NODE_COLUMNS, "owner", "hash", "siblings", "sides", *_ROOT_COLUMNS
            ),
            allowMissingColumns=True,
        )
        distance = 1
        while distance <= self.height:
            segments = _pointer_jump(
                segments if distance == 1 else settle(segments, "proof-segments"),
                distance,
            )
            distance *= 2
        return segments.select(
            "tree", "position", "owner", "hash", "siblings", "sides", *_ROOT_COLUMNS
        )


def _pointer_jump(segments: DataFrame, distance: int) -> DataFrame:
    """Double the segment length from ``distance``, keeping only levels that are multiples of ``2 * distance``.

    Up to 2 ** distance nodes join to the same ancestor. To limit skew, the ancestor is replicated once per salt
    bucket of roughly the square root of that many nodes, which keeps both the rows per join key and the
    replication factor small. Segments that already reach the root are unchanged.
    """
    bucket_bits = min(distance, max(distance // 2, 6))
    n_buckets = f"{1 << (distance - bucket_bits)}L"
    last_bucket = (
        f"shiftright(shiftright(width - 1, level - {distance}), {bucket_bits})"
    )
    salts = f"sequence(position * {n_buckets}, least((position + 1) * {n_buckets} - 1, {last_bucket}))"
    ancestors = segments.filter(f"level % {2 * distance} != 0").selectExpr(
        "tree",
        f"level - {distance} AS level",
        f"explode({salts}) AS salt",
        f"struct(siblings, sides, {', '.join(_ROOT_COLUMNS)}) AS rest",
    )
    descendants = segments.filter(f"level % {2 * distance} = 0")
    return (
        descendants.selectExpr("*", f"shiftright(position, {bucket_bits}) AS salt")
        .join(ancestors.hint("merge"), ["tree", "level", "salt"], "left")
        .selectExpr(
            *_NODE_COLUMNS,
            "owner",
            "hash",
            *(
                f"coalesce(concat({name}, rest.{name}), {name}) AS {name}"
                for name in ("siblings", "sides")
            ),
            *(f"coalesce(rest.{name}, {name}) AS {name}" for name in _ROOT_COLUMNS),
        )
    )


@dataclass(frozen=True)
class Manifest:
    """Inclusion proofs for a corpus and the fields hashed into its leaves. Create with ``build_manifest`` or ``load``.

    ``proofs`` has one row per document: ``doc_id``, ``group``, ``position`` within the group, ``leaf``, ``subroot``
    and ``root``. ``siblings`` holds a 32-byte hash per level from leaf to root, or empty bytes where the node was
    unpaired. ``sides`` has one character per level: L if the sibling is on the left, otherwise R.
    """

    proofs: DataFrame
    fields: Sequence[str] = FIELDS

    def save(self, folder: str) -> None:
        """Publish the manifest to ``folder``, replacing any previous version."""
        spark = self.proofs.sparkSession
        fields_df = create_small_dataframe(
            spark, [(list(self.fields),)], "fields array<string>"
        )
        publish(
            spark,
            folder,
            make_table_writer({"proofs": self.proofs, "fields": fields_df}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the latest manifest saved in ``folder``."""
        path = get_current_version_path(spark, folder)
        return cls(
            spark.read.parquet(f"{path}/proofs"),
            tuple(spark.read.parquet(f"{path}/fields").first()[0]),
        )

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or None if it is empty."""
        return next((root for (root,) in self.proofs.select("root").take(1)), None)

    def _differing(self, docs: DataFrame) -> DataFrame:
        """Return the leaves found only in the manifest (``is_gone``) or only in ``docs`` (``is_new``)."""
        manifest_leaves = self.proofs.selectExpr("doc_id", "leaf", "TRUE AS is_listed")
        all_leaves = manifest_leaves.union(
            repartition_small_scan(docs).selectExpr(
                "bigint(doc_id)", leaf_hash(self.fields), "FALSE"
            )
        )
        leaf_status = all_leaves.groupBy("doc_id", "leaf").agg(
            *columns(is_gone="every(is_listed)", is_new="every(NOT is_listed)")
        )
        return leaf_status.filter("is_gone OR is_new")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
        return self._differing(docs).filter("is_new").select("doc_id", "leaf")

    def verify(self, docs: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Return the proofs with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        Manifest rows are matched on doc_id and leaf. If a row is missing, the smallest new leaf with the same doc_id
        is used instead. If there is none, ``folded_root`` is null.

        An attacker who can modify the documents may also have rebuilt the manifest. To detect this, pass a separately
        stored ``trusted_root``, which is then used for comparison instead of the manifest's own root.
        """
        leaf_diff = settle(self._differing(docs), "differing-leaves")
        replacements = (
            leaf_diff.filter("is_new")
            .groupBy("doc_id")
            .agg(*columns(substitute="min(leaf)"))
        )
        missing = leaf_diff.filter("is_gone").join(replacements, "doc_id", "left")
        missing = missing.selectExpr(
            "doc_id AS gone_id", "leaf AS gone_leaf", "is_gone", "substitute"
        )
        join_condition = F.expr("leaf = gone_leaf AND doc_id <=> gone_id")
        expected_root = "root" if trusted_root is None else literal(trusted_root)
        return (
            self.proofs.join(
                broadcast_if_small(settle(missing, "changed-leaves"), "192"),
                join_condition,
                "left",
            )
            .selectExpr(
                *map(quoted, self.proofs.columns),
                f"{root_from_proof('if(is_gone, substitute, leaf)')} AS folded_root",
            )
            .selectExpr("*", f"folded_root <=> {expected_root} AS verified")
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    levels_per_pass: int = LEVELS_PER_PASS,
) -> Manifest:
    """Build a manifest over the ``fields`` of every row, with one tree per value of ``group_col`` (cast to string).

    Document text is read once and never shuffled. ``levels_per_pass`` does not affect the result.
    """
    # Prefix non-null groups so that null can map to '', a distinct, non-null join key that sorts first.
    leaves = repartition_small_scan(docs).selectExpr(
        f"coalesce('+' || string({quoted(group_col)}), '') AS tree",
        "bigint(doc_id) AS owner",
        f"{leaf_hash(fields)} AS hash",
    )
    group_trees = _Forest.grow(settle(leaves, "leaves"), levels_per_pass)
    top_tree = _Forest.grow(
        settle(
            group_trees.tops.selectExpr("'' AS tree", "tree AS owner", "hash"), "tops"
        ),
        levels_per_pass,
    )
    root_segment = top_tree.tops.selectExpr(
        *_NODE_COLUMNS,
        "owner",
        "unhex(hash) AS hash",
        "CAST(array() AS array<binary>) AS siblings",
        "'' AS sides",
        "string(NULL) AS subroot",
        "hash AS root",
    )
    subroot_paths = top_tree.paths(root_segment).selectExpr(
        "owner AS tree", "siblings", "sides", "root"
    )
    subroot_segments = group_trees.tops.selectExpr(
        *_NODE_COLUMNS, "owner", "unhex(hash) AS hash", "hash AS subroot"
    ).join(subroot_paths, "tree")
    proofs = group_trees.paths(settle(subroot_segments, "subroots")).selectExpr(
        "owner AS doc_id",
        "if(tree = '', NULL, substr(tree, 2)) AS `group`",
        "position",
        f"{_to_hex('hash')} AS leaf",
        *_ROOT_COLUMNS,
        "siblings",
        "sides",
    )
    return Manifest(settle(proofs, "proofs"), tuple(fields))
