"""Convert reply trees into formatted conversations using only DataFrame operations.

Self-joins trace every leaf to its root by pointer jumping. Each join doubles the distance covered, so a path of a
thousand messages takes ten, and completed paths drop out of later iterations. A path is stored as one narrow row per
message, never as an array. Texts are excluded from the traversal and shuffled once, by tree. Very large trees are
first pruned to their selected branches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.llm.chat_template import ChatTemplate
from epitally.llm.corpus import empty_if_null, read_corpus
from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.reshape import union_all
from epitally.operators.skew import find_hot_groups
from epitally.storage import materialize

DEFAULT_TEMPLATE = ChatTemplate()
SCORE_DECIMALS = 9


def _node_key(message_id: Column) -> Column:
    """Build a message key that is unique across trees. Unlike plain columns, structs with null fields still join."""
    return F.struct("tree_id", message_id.alias("message_id"))


def _build_ancestor_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on the path from each leaf (``start``) to its root, with its ``distance`` from the leaf.

    Each jump points from a message to its ancestor ``stride`` levels up, and tracks the minimum node along the way as
    ``least``. Two consecutive jumps with the same minimum indicate a cycle and are not extended.
    """
    leaves = edges.join(
        edges.select(F.col("parent").alias("node")).distinct(), "node", "left_anti"
    )
    paths = materialize(
        leaves.select(
            F.col("node").alias("start"),
            "node",
            F.lit(0).cast("bigint").alias("distance"),
        )
    )
    jumps = (
        edges.filter(F.col("parent").isNotNull())
        .select("node", "parent", "parent")
        .toDF("start", "node", "least")
    )
    segments, stride = [paths], 1
    while not jumps.isEmpty():
        frontier = paths.unionByName(jumps, allowMissingColumns=True)
        advanced = skew_aware_lookup_join(
            frontier, [jumps.toDF("node", "target", "next_least")], ["node"]
        )
        advanced = materialize(advanced.filter(F.col("target").isNotNull()))
        leaf_paths = advanced.filter(F.col("distance").isNotNull())
        segments.append(
            leaf_paths.select("start", "target", F.col("distance") + stride).toDF(
                *paths.columns
            )
        )
        paths = leaf_paths.select(*paths.columns).union(segments[-1])
        next_jumps = advanced.filter(F.col("least") != F.col("next_least"))
        jumps = next_jumps.select(
            "start", "target", F.least("least", "next_least")
        ).toDF(*jumps.columns)
        stride = 2 * stride
    return union_all(segments)


def select_best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Return each tree's top ``keep`` root-to-leaf paths: ``tree_id``, ``branch``, ``score``, ``turn``, ``message_id``.

    ``messages`` must have ``tree_id``, ``message_id``, ``parent_id`` and ``score``. A branch's score is the mean of its
    message scores, ignoring null and NaN. Branches are ranked from 1 by descending score, nulls last, with ties broken
    by longer branch and then by smaller leaf id.

    A message with a null or missing parent is a root. Paths that lead into a cycle have no root and produce no branch.
    Rows with the same ids are merged, using their minimum parent and maximum score. Null is treated as a valid id.
    """
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    edges = messages.groupBy(_node_key(F.col("message_id")).alias("node")).agg(
        F.min(F.when(parent_id.isNotNull(), _node_key(parent_id))).alias("parent"),
        F.max(F.nanvl(F.col("score").cast("double"), F.lit(None))).alias("score"),
    )
    edges = materialize(edges).withColumn("exists", F.lit(True))
    paths = materialize(
        skew_aware_lookup_join(_build_ancestor_paths(edges), [edges], ["node"])
    )
    branches = paths.groupBy("start").agg(
        F.round(F.avg("score"), SCORE_DECIMALS).alias("score"),
        F.count("exists").alias("length"),
        F.bool_or(F.col("parent").isNull()).alias("has_root"),
    )
    rank_window = Window.partitionBy("start.tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("length"), "start"
    )
    ranked = branches.filter("has_root").withColumn(
        "branch", F.row_number().over(rank_window)
    )
    selected = (
        paths.filter("`exists`")
        .drop("score")
        .join(ranked.filter(F.col("branch") <= keep), "start")
    )
    turn = F.col("length") - 1 - F.col("distance")
    return selected.select(
        "node.tree_id", "branch", "score", turn.alias("turn"), "node.message_id"
    )


def _message_struct() -> Column:
    return F.struct(
        empty_if_null("role").alias("role"), empty_if_null("text").alias("text")
    ).alias("said")


def _prune_large_trees(contents: DataFrame, branches: DataFrame) -> DataFrame:
    """Prune trees that are too large for one task to the deduplicated messages on their selected branches."""
    hot_trees = find_hot_groups(contents, ["tree_id"])
    node_key = _node_key(F.col("message_id")).alias("node")
    if not hot_trees:
        return contents
    hot_messages = (
        contents.filter(hot_trees.contains_row())
        .groupBy(node_key)
        .agg(F.max("said").alias("said"))
    )
    selected = hot_messages.join(
        branches.filter(hot_trees.contains_row()).select(node_key), "node", "left_semi"
    )
    return contents.filter(~hot_trees.contains_row()).unionByName(
        selected.select("node.*", "said")
    )


def _union_by_tree(contents: DataFrame, branches: DataFrame) -> DataFrame:
    """Union content and branch rows and repartition by tree, so later per-tree steps do not shuffle the texts again."""
    return union_all([contents, branches]).repartition("tree_id")


def _render(tree_rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Attach the message content (``said``) to each turn, and render each branch as text with its loss spans."""
    turns = tree_rows.withColumn(
        "said", F.max("said").over(Window.partitionBy("tree_id", "message_id"))
    )
    turns = turns.filter(F.col("branch").isNotNull()).select(
        "tree_id", "branch", "score", "turn", "said.*"
    )
    turns = turns.withColumns(
        {"head": template.head(F.col("role")), "text": template.body(F.col("text"))}
    )

    running_window = (
        Window.partitionBy("tree_id", "branch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(F.length("head") + F.length("text") + len(template.tail)).over(
        running_window
    ) - len(template.tail)
    turns = turns.withColumn("end", end_offset.cast("int"))
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    rendered_turn = F.struct(
        "turn", F.concat("head", "text", F.lit(template.tail)).alias("written")
    )
    return turns.groupBy("tree_id", "branch", "score").agg(
        F.array_join(F.sort_array(F.collect_list(rendered_turn))["written"], "").alias(
            "formatted"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )


def format_reply_trees(
    messages: DataFrame, keep: int = 1, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format each branch from ``select_best_branches`` as one row.

    Returns ``tree_id``, ``branch``, ``score``, ``formatted`` and ``loss_spans``. ``messages`` must also have ``role``
    and ``text``, where null is treated as empty; other columns are ignored. Rows with the same ids are deduplicated,
    keeping the last by role and text. Texts are never truncated. The spans cover exactly the text of each turn with a
    trained role, as zero-based, end-exclusive code point offsets.
    """
    branches = materialize(select_best_branches(messages, keep))
    contents = _prune_large_trees(
        messages.select("tree_id", "message_id", _message_struct()), branches
    )
    return _render(_union_by_tree(contents, branches), template)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format logs of ``conv_id``, ``turn``, ``role`` and ``text``, treating each conversation as a single-branch tree.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``. Every row is a turn, including duplicates. Rows are ordered
    by turn number, nulls last, with ties broken by role and text. Null roles and texts are treated as empty, rows with
    a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    contents = conversations.select("conv_id", "turn", _message_struct()).toDF(
        "tree_id", "logged", "said"
    )
    position = F.col("n")
    # Texts only affect the order when turn numbers tie, so the paths can be built from row counts alone.
    positions = (
        contents.groupBy("tree_id")
        .count()
        .withColumn("n", F.explode(F.sequence(F.lit(1), "count")))
    )
    chains = positions.withColumns(
        {
            "message_id": position,
            "parent_id": F.nullifzero(position - 1),
            "score": F.lit(None),
        }
    )

    turn_window = Window.partitionBy("tree_id", "branch").orderBy(
        F.asc_nulls_last("logged"), "said"
    )
    tree_rows = _union_by_tree(contents, select_best_branches(chains))
    tree_rows = tree_rows.withColumn(
        "message_id", F.coalesce("message_id", F.row_number().over(turn_window))
    )
    return _render(tree_rows, template).select(
        F.col("tree_id").alias("conv_id"), "formatted", "loss_spans"
    )


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of their turns and the text in their loss spans.

    Reconcile these against the same metrics from the source to verify that formatting is lossless and masks correctly.
    """
    parsed = formatted.select(
        "conv_id",
        template.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            template.masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's turns as its loss mask."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))
