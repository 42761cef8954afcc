"""Merkle manifest of a dataset: a single digest that commits to every row, plus an inclusion proof per row.

All digests are SHA-256 over the text of their inputs, in lower-case hex. Each source's rows are the leaves of a
tree whose root is that source's *subroot*, and the subroots are the leaves of a top tree that yields the *root*.
Each level is built by hashing consecutive groups of ``arity`` nodes (the last may be smaller) until one remains.

Proofs are built by pointer jumping (Wyllie, 1979). Every node starts with a *path*: a pointer to its parent and
the proof segment holding the siblings along the way. Each self-join of the paths doubles the distance they
cover, so a tree of depth d needs log2(d) joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.arrays import collect_sorted_list
from reelwright.operators.frames import union_all
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import number_rows
from reelwright.sources.scratch import materialize, new_scratch_path

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Source trees are keyed by '+' followed by the source, or '' for null, so their keys sort in source order.
_TOP_TREE_KEY = "*"
_MAX_BLOCK_SIZE = 1024
_PROOF_STEPS_TYPE = "array<struct<before binary, after binary>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``-`` if null and as ``<UTF-8 byte length>:<string value>`` otherwise."""
    values = [F.col(field).cast("string") for field in fields]
    prefixes = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":")), F.lit("-")
        )
        for value in values
    ]
    return F.sha2(
        F.concat_ws("", *(part for pair in zip(prefixes, values) for part in pair)), 256
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof. Return null for a null leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _node_id_expr(level: str, position: str) -> str:
    return f"concat_ws(':', {level}, {position}, tree)"


def _build_upper_levels(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the next few levels above the given level of each tree, including each node's ``children``.

    A block of adjacent nodes determines several levels above it, so they can all be built with one shuffle.
    """
    height = max(
        n_levels
        for n_levels in range(1, 11)
        if n_levels == 1 or arity**n_levels <= _MAX_BLOCK_SIZE
    )
    block = F.expr(f"place div {arity**height} AS block")
    blocks = nodes.groupBy("tree", "level", "width", block).agg(
        collect_sorted_list("digest", "place").alias("digests_0")
    )
    for step in range(1, height + 1):
        child_col = f"digests_{step - 1}"
        groups_expr = f"transform(sequence(1, size({child_col}), {arity}), first -> slice({child_col}, first, {arity}))"
        digests_expr = f"transform(runs_{step}, run -> sha2(array_join(run, ''), 256))"
        blocks = blocks.withColumn(f"runs_{step}", F.expr(groups_expr)).withColumn(
            f"digests_{step}", F.expr(digests_expr)
        )
    level_structs = ", ".join(
        f"""struct({step} AS step, {arity**step}L AS span, (width - 1) div {arity ** (step - 1)} > 0 AS needed,
            runs_{step} AS runs, digests_{step} AS digests)"""
        for step in range(1, height + 1)
    )
    stacked = blocks.selectExpr(
        "tree", "level", "width", "block", f"inline(array({level_structs}))"
    ).filter("needed")
    return stacked.selectExpr("*", "posexplode(runs) AS (within, children)").selectExpr(
        "tree",
        "level + step AS level",
        f"block * ({arity**height} div span) + within AS place",
        "(width - 1) div span + 1 AS width",
        "digests[within] AS digest",
        "children",
    )


def _build_forest(leaves: DataFrame, arity: int) -> DataFrame:
    """Return all nodes, leaves included, given materialized leaves (tree, place, width, digest). Roots have width 1."""
    layers = [
        leaves.selectExpr(
            "tree",
            "0 AS level",
            "place",
            "width",
            "digest",
            "array_repeat('', 0) AS children",
        )
    ]
    while next_level := layers[-1].selectExpr("max(level) + 1").first()[0]:
        frontier = layers[-1].filter(f"level = {next_level - 1} AND width > 1")
        if frontier.isEmpty():
            break
        layers.append(materialize(_build_upper_levels(frontier, arity)))
    return union_all(layers)


def _build_parent_paths(nodes: DataFrame, arity: int) -> DataFrame:
    """Return the path from each child of ``nodes`` to its parent. The ancestor is null if the parent is the root."""
    left_siblings = "slice(children, 1, within)"
    right_siblings = f"slice(children, within + 2, {arity})"
    step_expr = f"struct(unhex(array_join({left_siblings}, '')) AS before, unhex(array_join({right_siblings}, '')) AS after)"
    return nodes.selectExpr("*", "posexplode(children) AS (within, child)").selectExpr(
        f"{_node_id_expr('level - 1', f'place * {arity} + within')} AS node",
        f"if(tree = '{_TOP_TREE_KEY}', NULL, level - 1) AS level",
        f"if(tree = '{_TOP_TREE_KEY}' AND width = 1, NULL, {_node_id_expr('level', 'place')}) AS ancestor",
        f"array({step_expr}) AS segment",
        "string(NULL) AS subroot",
    )


def _extend_paths(
    paths: DataFrame, ancestor_paths: DataFrame, salted: bool = True
) -> DataFrame:
    """Extend each path with the one in ``ancestor_paths`` that starts at its ancestor."""
    targets = ancestor_paths.selectExpr(
        "node AS ancestor",
        "ancestor AS further",
        "segment AS rest",
        "subroot AS passed",
    )
    joined = (
        salted_join(paths, targets, ["ancestor"], ["node"])
        if salted
        else paths.join(targets, "ancestor", "left")
    )
    updated_columns = {
        "ancestor": F.col("further"),
        "segment": F.expr("nvl2(rest, concat(segment, rest), segment)"),
        "subroot": F.coalesce("subroot", "passed"),
    }
    return joined.withColumns(updated_columns).select(*paths.columns)


def _resolve_root_paths(paths: DataFrame) -> DataFrame:
    """Extend materialized internal-node paths to the root by pointer jumping; return those that leaves can reference.

    Source-tree nodes that those paths can no longer point to are pruned, which drops every other level in each
    round. Near the root, a third of all paths may share one join key, so the join is salted to handle the skew.
    """
    distance = 1
    while not (unresolved := paths.filter("ancestor IS NOT NULL")).isEmpty():
        distance *= 2
        level_filter = f"level IS NULL OR (level - 1) % {distance} = 0"
        resolved = paths.filter("ancestor IS NULL").filter(level_filter)
        paths = materialize(
            _extend_paths(unresolved.filter(level_filter), paths).unionByName(resolved)
        )
    return paths.filter("level IS NULL OR level = 1")


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest. ``root`` is None if the dataset was empty.

    ``leaves`` holds each row's path to its parent, and ``paths`` the remaining path to the root, shared by siblings.
    """

    root: str | None
    fields: tuple[str, ...]
    leaves: DataFrame
    paths: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        root, fields = spark.read.parquet(f"{folder}/root").first()
        return cls(
            root,
            tuple(fields),
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/paths"),
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with doc_id, leaf, subroot, root and ``proof``.

        A proof has one step per level, holding the concatenated sibling digests ``before`` and ``after`` the node.
        """
        return self._with_proofs(self.leaves)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return ``proofs`` plus ``folded_root``, recomputed from the matching row of ``documents``, and ``verified``.

        A deleted row has a null folded_root and fails verification. If several rows share a doc_id, an unchanged
        row is preferred, then the one with the smallest leaf digest. Use ``unlisted`` to find added rows.
        """
        current = materialize(
            documents.select(
                F.col("doc_id").alias("seen_id"), leaf_digest(self.fields).alias("seen")
            )
        )
        distinct_digests = current.selectExpr(
            "seen AS leaf", "seen AS unchanged"
        ).distinct()
        min_digest_by_id = current.groupBy(
            F.expr("struct(seen_id AS doc_id) AS id")
        ).agg(F.min("seen").alias("changed"))
        leaves = self.leaves.withColumn("id", F.struct("doc_id"))
        matched = materialize(
            salted_join(leaves, distinct_digests, ["leaf"], ["node"], "left")
        )
        compared = salted_join(matched, min_digest_by_id, ["id"], ["node"], "left")
        with_proofs = self._with_proofs(
            compared.selectExpr(*self.leaves.columns, "nvl(unchanged, changed) AS seen")
        )
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof("seen", "proof")
        ).drop("seen")
        return recomputed.withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the new or modified rows of ``documents`` (those with no matching leaf), preserving all columns."""
        known_leaves = self.leaves.select("leaf").distinct()
        return documents.join(
            known_leaves, leaf_digest(self.fields) == known_leaves["leaf"], "left_anti"
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        proof_expr = "transform(segment, step -> struct(lower(hex(step.before)) AS before, lower(hex(step.after)) AS after))"
        extra_columns = [
            column for column in leaves.columns if column not in self.leaves.columns
        ]
        root = F.lit(self.root).cast("string").alias("root")
        full_paths = _extend_paths(leaves, self.paths, salted=False)
        return full_paths.select(
            "doc_id",
            "leaf",
            "subroot",
            root,
            F.expr(proof_expr).alias("proof"),
            *extra_columns,
        )


def build_manifest(
    documents: DataFrame,
    folder: str | None = None,
    arity: int = 3,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> Manifest:
    """Commit to the ``fields`` of every row, in a new folder that is by default under spark.checkpoint.dir.

    Within a source, leaves ascend by doc_id, null first, and then by digest; repeated rows each are a leaf.
    Subroots ascend by the bytes of their source, null first. A lone leaf is its own subroot, and a lone subroot
    is the root. Null and empty values hash differently, texts of any length are hashed whole, other columns are
    ignored, and no rows give no root and no proofs. The texts are read once and never shuffled.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    spark = documents.sparkSession
    folder = folder or new_scratch_path(documents.sparkSession)
    tree_key = F.expr("nvl(concat('+', source), '')").alias("tree")
    hashed = materialize(
        documents.select("doc_id", tree_key, leaf_digest(fields).alias("digest"))
    )
    ranked = number_rows(hashed, ["tree"], ["doc_id", "digest"], total="width")
    leaves = materialize(
        ranked.selectExpr("doc_id", "tree", "rank - 1 AS place", "width", "digest")
    )
    source_trees = _build_forest(leaves, arity)

    source_roots = source_trees.filter("width = 1").selectExpr(
        "tree", "digest", "level", f"{_node_id_expr('level', 'place')} AS top"
    )
    subroots = number_rows(source_roots, [], ["tree"], total="width").withColumn(
        "tree", F.lit(_TOP_TREE_KEY)
    )
    subroots = materialize(subroots.withColumn("place", F.col("rank") - 1))
    top_tree = _build_forest(subroots, arity)
    root = top_tree.filter("width = 1").select(F.min("digest")).first()[0]

    # A subroot is both the root of a source tree and a leaf of the top tree; key its path by the source-tree node id.
    top_leaf_paths = _build_parent_paths(top_tree.filter("level = 1"), arity).select(
        "node", "ancestor", "segment"
    )
    subroot_paths = subroots.selectExpr(
        "*", f"{_node_id_expr('0', 'place')} AS node"
    ).join(top_leaf_paths, "node", "left")
    segment_expr = f"nvl(segment, cast(array() AS {_PROOF_STEPS_TYPE})) AS segment"
    subroot_paths = subroot_paths.selectExpr(
        "top AS node", "level", "ancestor", segment_expr, "digest AS subroot"
    )
    paths = materialize(
        union_all(
            [
                _build_parent_paths(
                    source_trees.unionByName(top_tree.filter("level > 1")), arity
                ),
                subroot_paths,
            ]
        )
    )

    leaf_nodes = leaves.selectExpr(
        "doc_id", "digest AS leaf", f"{_node_id_expr('0', 'place')} AS node"
    )
    leaf_nodes.join(paths.filter("level = 0").drop("level"), "node").write.parquet(
        f"{folder}/leaves"
    )
    _resolve_root_paths(paths.filter("NOT level <=> 0")).write.parquet(
        f"{folder}/paths"
    )
    summary = spark.range(1).select(
        F.lit(root).cast("string").alias("root"), F.lit(list(fields)).alias("fields")
    )
    summary.write.parquet(f"{folder}/root")
    return Manifest.read(spark, folder)
