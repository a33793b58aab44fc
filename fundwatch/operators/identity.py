"""Identity reconciliation: tax ids and fund codes linked through account codes.

The account table is a bipartite graph between tax ids and fund codes. Its
connected components group every tax id and code that may name the same
fund. Components are found by iterative minimum-label propagation with
pointer jumping, each round a few joins and aggregations, until no label
changes. Each round's
labels are checkpointed to the shared checkpoint folder so the lineage stays
one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.session import checkpoint_dir


def account_edges(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tax id nodes, tax id - fund code edges) of the account table.

    A fund code is the account code's decimal text without its last
    character; a null or one-digit code gives no edge, but its tax id is
    still a node.
    """
    text = F.col("account_code").cast("string")
    code = F.when(F.length(text) >= 2, F.regexp_replace(text, ".$", ""))
    taxes = accounts.select("tax_id").distinct()
    edges = (accounts.select("tax_id", code.alias("code")).where(F.col("code").isNotNull())
             .distinct())
    return taxes, edges


def _propagate(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: codes take their tax ids' least label, tax ids take their codes' least,
    then each tax id jumps to its label's own label.

    Labels are tax ids of the same component and only decrease. The jump
    (pointer jumping) lets a label travel along a chain of labels in one
    round, so long chains settle in a logarithmic number of rounds.
    """
    code_labels = (edges.join(labels, "tax_id").groupBy("code")
                   .agg(F.min("label").alias("label")))
    offered = (edges.join(code_labels, "code").groupBy("tax_id")
               .agg(F.min("label").alias("offered")))
    stepped = labels.join(offered, "tax_id", "left").select(
        "tax_id", F.least("label", F.coalesce("offered", "label")).alias("label"))
    parents = stepped.select(F.col("tax_id").alias("label"), F.col("label").alias("parent"))
    return stepped.join(parents, "label", "left").select(
        "tax_id", F.least("label", F.coalesce("parent", "label")).alias("label"))


def identity_labels(accounts: DataFrame, max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Final (tax_id, label) and (code, label), the label being the component's least tax id.

    Runs rounds until a round changes no label; raises if ``max_rounds`` is
    reached first, rather than returning partial components.
    """
    checkpoint_dir(accounts.sparkSession)
    taxes, edges = account_edges(accounts)
    edges = edges.checkpoint()
    labels = taxes.select("tax_id", F.col("tax_id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        new = _propagate(labels, edges).checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "tax_id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            code_labels = (edges.join(labels, "tax_id").groupBy("code")
                           .agg(F.min("label").alias("label")))
            return labels, code_labels
    raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")


def fund_identity_groups(accounts: DataFrame) -> DataFrame:
    """One row per node: its kind, text, group (least tax id) and group size."""
    tax_labels, code_labels = identity_labels(accounts)
    nodes = (tax_labels.select(F.lit("tax_id").alias("node_kind"), F.col("tax_id").alias("node"),
                               F.col("label").alias("group_id"))
             .unionByName(code_labels.select(F.lit("fund_id").alias("node_kind"),
                                             F.col("code").alias("node"),
                                             F.col("label").alias("group_id"))))
    sizes = nodes.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(sizes, "group_id").select(
        "node_kind", "node", "group_id", "group_size")
