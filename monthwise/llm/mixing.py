"""Mix sources to target weights by budgets that flow down a tree.

The levels of the tree are columns, such as domain, language and source. A token
budget is split among a node's children by weight. A child that has too little
text takes what it has, and its siblings share the rest before any other branch
does. A leaf's budget is filled by whole epochs and then by a prefix of one more
epoch, in an order that the seed and the epoch decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.rows import free_names
from monthwise.sources.storage import ensure_checkpoint_dir

Path = tuple[str | None, ...]
_LEAF_FIELDS = "leaf array<string>, full_epochs int, rest bigint"
_DIGIT_BITS = 16


@dataclass(frozen=True)
class Mixture:
    """What to draw from each branch.

    ``weights`` has a node's weight against its siblings by its path from the top,
    such as ``("web", "en")``; a node not named there weighs 1. ``budget_share`` is
    the wanted number of tokens as a share of those there are. No text is taken
    more than ``max_epochs`` times.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    budget_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def split_budget(available: Mapping[Path, int], budget: int, mixture: Mixture) -> dict[Path, int]:
    """The token budget of each leaf, at most ``max_epochs`` times what it has."""
    room: dict[Path, int] = defaultdict(int)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, tokens in available.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] += tokens * mixture.max_epochs
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    budgets: dict[Path, int] = {}
    open_ = [((), min(budget, room[()]))] if available else []
    while open_:
        node, amount = open_.pop()
        if node in available:
            budgets[node] = amount
        else:
            open_ += _shared_out(amount, {child: room[child] for child in children[node]}, mixture.weights).items()
    return budgets


def _shared_out(amount: int, room: Mapping[Path, int], weights: Mapping[Path, float]) -> dict[Path, int]:
    """Split ``amount`` among siblings by weight; what one cannot take goes to the others."""
    shares: dict[Path, int] = {}
    waiting = sorted(room, key=lambda child: (room[child] / max(weights.get(child, 1.0), 1e-12), str(child)))
    left = sum(weights.get(child, 1.0) for child in waiting)
    for child in waiting:
        weight = weights.get(child, 1.0)
        shares[child] = min(room[child], int(amount * weight / left) if left > 1e-12 else 0)
        amount -= shares[child]
        left -= weight
    return shares


def mix_sources(docs: DataFrame, levels: Sequence[Column], mixture: Mixture, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The drawn documents with all their columns, and the column ``epoch`` from 0.

    A document appears once for each epoch it is drawn in. Where ``docs`` has a
    column ``epoch``, the new one gets a trailing ``_``. A null level is a branch of
    its own; a text without words has no tokens and is drawn with its neighbours in
    the order. Rows of equal id and text are drawn together. Texts stay where they
    are: only counts by leaf and by range of the order are shuffled, and the cuts, one
    row for each leaf, go to all tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaf_name, full, rest, cut, epoch = free_names(docs, "leaf", "full_epochs", "rest", "cut", "epoch")
    leaf = F.array(*[level.cast("string") for level in levels])
    tokens = F.coalesce(F.regexp_count(docs[text_column], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    row = F.xxhash64(docs[id_column], docs[text_column])
    counted = docs.select(leaf.alias("leaf"), row.alias("row"), tokens.alias("tokens")).checkpoint()

    found = _cuts(counted, _leaf_budgets(counted, mixture), mixture.seed)
    cuts = docs.sparkSession.createDataFrame(list(found.toLocalIterator()), found.schema).select(F.col("leaf").alias(leaf_name), F.col("full_epochs").alias(full), F.col("cut").alias(cut))
    drawn = docs.withColumn(leaf_name, leaf).join(F.broadcast(cuts), leaf_name)
    last = F.when(_order(row, F.col(full), mixture.seed) <= F.col(cut), 1).otherwise(0)
    epochs = F.col(full) + last
    return drawn.where(epochs > 0).select(*[docs[name] for name in docs.columns], F.explode(F.sequence(F.lit(0), epochs - 1)).alias(epoch))


def _order(row: Column, epoch: Column, seed: int) -> Column:
    """A row's place in the order of an epoch, as a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, row), 1)


def _leaf_budgets(counted: DataFrame, mixture: Mixture) -> DataFrame:
    """Whole epochs and remaining tokens of each leaf; there is one row for each source."""
    available = {tuple(row["leaf"]): row["tokens"] for row in counted.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).toLocalIterator()}
    budgets = split_budget(available, int(sum(available.values()) * mixture.budget_share), mixture)
    rows = [(list(leaf), *divmod(budget, max(available[leaf], 1))) for leaf, budget in budgets.items()]
    return counted.sparkSession.createDataFrame(rows, _LEAF_FIELDS)


def _cuts(counted: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """The last place of each leaf's order that still fits, or -1.

    Sums over ranges of the order find the range where the budget ends. Only rows
    of that range are added up one by one.
    """
    placed = counted.join(budgets, "leaf").withColumn("place", _order(F.col("row"), F.col("full_epochs"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 63 - _DIGIT_BITS))
    so_far = Window.partitionBy("leaf").orderBy("range")
    sums = placed.groupBy("leaf", "rest", "range").agg(F.sum("tokens").alias("tokens")).withColumn("total", F.sum("tokens").over(so_far))
    ends = sums.where((F.col("total") > F.col("rest")) & (F.col("total") - F.col("tokens") <= F.col("rest")))
    ends = ends.select("leaf", "range", (F.col("total") - F.col("tokens")).alias("before"))
    inside = placed.join(ends, ["leaf", "range"]).withColumn("total", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")))
    last = inside.groupBy("leaf").agg(
        F.max(F.when(F.col("total") <= F.col("rest"), F.col("place"))).alias("fits"),
        (F.shiftleft(F.first("range"), 63 - _DIGIT_BITS) - 1).alias("range_before"),
    )
    cut = F.when(F.col("rest") == 0, F.lit(-1)).otherwise(F.coalesce("fits", "range_before", F.lit(2**63 - 1)))
    return budgets.join(last, "leaf", "left").select("leaf", "full_epochs", cut.cast("bigint").alias("cut"))
