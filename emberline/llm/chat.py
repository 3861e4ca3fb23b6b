"""Formatting conversations as prefix trees for training.

Conversations that begin with the same turns share them: a tree holds every shared turn
once, in depth-first order.  Each node knows where its characters lie in the tree's
text, the position of its first character on its own path (so positions run on as if the
conversation stood alone), and the intervals of the text that belong to its ancestors:
what its characters may attend to, beside the earlier ones of the node itself.

A turn that too many conversations share for one task is a tree of its own, and the trees of
what follows continue it.  So every shared turn is written once, however many share it.

The characters of the template cannot occur inside a text: ``#``, ``<`` and the
backslash are written as a backslash and a letter, and read back by ``parse``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.tables import materialize

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l"}
ROLE_ESCAPES = ESCAPES | {":": "\\c"}
_BACK = {v[1]: k for k, v in ROLE_ESCAPES.items()}
LOSS_ROLE = "assistant"
SALTS = 64

TREE_SCHEMA = """tree_id string, continues array<string>, text string,
    nodes array<struct<parent: int, start: int, end: int, position: int, loss_start: int, loss_end: int,
                       attends: array<struct<tree: string, start: int, end: int>>>>,
    conversations array<struct<conv_id: long, node: int>>"""


def escape(text: str, escapes: dict[str, str] = ESCAPES) -> str:
    return text.translate(str.maketrans(escapes))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _BACK[m[1]], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends in it."""
    head, body = TURN_START + escape(role, ROLE_ESCAPES) + ROLE_END, escape(text)
    return head + body + TURN_END, len(head), len(head) + len(body)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition(ROLE_END)
        turns.append((unescape(role), unescape(text)))
    return turns


def build_tree(conversations: list[tuple[int, list[tuple[str, str]]]], above: tuple[tuple[str, int], ...] = ()) -> dict:
    """The prefix tree of (conv_id, turns), written depth-first; children keep the order of arrival.

    ``above`` has the id and length of each tree that this one continues, outermost first.
    """
    children: list[dict] = [{}]
    turns: list[tuple[str, str] | None] = [None]
    ends: dict[int, list[int]] = {}
    for conv_id, conversation in conversations:
        at = 0
        for turn in conversation:
            if turn not in children[at]:
                children[at][turn] = len(turns)
                turns.append(turn)
                children.append({})
            at = children[at][turn]
        ends.setdefault(at, []).append(conv_id)

    text, nodes, found, length = [], [], [], 0
    # Node, parent's number, position, intervals of the path; an interval of this text names no tree.
    stack = [(0, -1, sum(n for _, n in above), tuple((tree, 0, n) for tree, n in above))]
    while stack:
        at, parent, position, path = stack.pop()
        number = parent
        if turns[at] is not None:
            piece, begin, end = format_turn(*turns[at])
            loss = turns[at][0] == LOSS_ROLE
            number = len(nodes)
            nodes.append({"parent": parent, "start": length, "end": length + len(piece), "position": position,
                          "loss_start": length + begin if loss else length, "loss_end": length + end if loss else length,
                          "attends": [{"tree": t, "start": a, "end": b} for t, a, b in path]})
            if path and path[-1][0] is None and path[-1][2] == length:  # a first child follows its parent: one interval
                path = (*path[:-1], (None, path[-1][1], length + len(piece)))
            else:
                path = (*path, (None, length, length + len(piece)))
            text.append(piece)
            length += len(piece)
            position += len(piece)
        found += [{"conv_id": c, "node": number} for c in ends.get(at, ())]
        stack += [(child, number, position, path) for child in reversed(children[at].values())]
    return {"text": "".join(text), "nodes": nodes, "conversations": found}


def prefix_trees(conversations: DataFrame, per_tree: int = 256) -> DataFrame:
    """Trees over ``conversations`` (conv_id, turn, role, text; other columns are ignored).

    Turns are ordered by number, then role and text; NULL roles and texts count as empty, and
    repeated rows as separate turns.  Rows with a NULL conv_id form one conversation.  Lengths
    and places count code points.

    A beginning that more than ``per_tree`` conversations share ends in a tree with its last turn
    alone.  ``continues`` lists the trees before a tree, outermost first; their whole texts are
    part of its paths, and ``attends`` names them.  A conversation that ends with such a turn is listed
    in a tree without text that continues it, at node -1.
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # A beginning's digest covers the one before it, and each turn's role and text by themselves.
    begun = F.aggregate("turns", F.array().cast("array<string>"), lambda done, t: F.concat(done, F.array(F.md5(F.concat(
        F.coalesce(F.get(done, F.size(done) - 1), F.lit("")), F.md5(t["role"].cast("binary")), F.md5(t["text"].cast("binary")))))))
    whole = materialize(conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select(
            "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .withColumn("begun", begun), "conversations")

    steps = whole.select("conv_id", F.posexplode("begun").alias("at", "beginning"))
    # One of the conversations, any but the one without an id, shows the turn.
    shared = materialize(steps.groupBy("beginning").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                                                        F.first("at").alias("at")).where(F.col("n") > per_tree), "shared-turns")
    salt = F.pmod(F.xxhash64("conv_id"), F.lit(SALTS))  # a third of all conversations may share one beginning
    salted = shared.select("beginning", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    depths = steps.withColumn("salt", salt).join(salted, ["beginning", "salt"]).groupBy("conv_id").agg(
        (F.max("at") + 1).alias("depth"), F.min("n").alias("n")).withColumnRenamed("conv_id", "_id")
    depth = F.coalesce("depth", F.lit(0))
    equal = F.concat_ws("-", F.get("begun", depth - 1), F.pmod(F.xxhash64("conv_id"), F.ceil(F.col("n") / per_tree)))
    rest = whole.join(depths, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", "turns", "begun", depth.alias("depth"), F.coalesce(F.get("begun", depth), equal).alias("tree_id"),
        F.lit(True).alias("listed"))
    trunks = whole.join(shared, "conv_id").select(
        "conv_id", F.slice("turns", F.lit(1), F.col("at") + 1).alias("turns"), "begun", F.col("at").alias("depth"),
        F.col("beginning").alias("tree_id"), F.lit(False).alias("listed"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("conv_id", na_position="first")
        first = rows.iloc[0]
        depth = int(first["depth"])
        above = tuple((tree, len(format_turn(t["role"], t["text"])[0]))
                      for tree, t in zip(first["begun"][:depth], first["turns"][:depth]))
        tree = build_tree([(None if pd.isna(c) else int(c), [(t["role"], t["text"]) for t in turns[depth:]])
                           for c, turns in zip(rows["conv_id"], rows["turns"])], above)
        if not first["listed"]:
            tree["conversations"] = []
        return pd.DataFrame([{"tree_id": key[0], "continues": [t for t, _ in above]} | tree])

    return rest.unionByName(trunks).groupBy("tree_id").applyInPandas(run, TREE_SCHEMA)


def read_back(trees: DataFrame) -> DataFrame:
    """Per conversation, what its path through a tree says.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (all text under the loss mask, as it was before escaping),
    formatted_chars.
    """
    trees = materialize(trees, "trees")
    before = trees.select(F.col("tree_id").alias("_tree"), F.posexplode("continues").alias("at", "tree_id")).join(
        trees.select("tree_id", "text", F.get("nodes", F.lit(0)).alias("node")), "tree_id").groupBy("_tree").agg(
        F.sort_array(F.collect_list(F.struct("at", "tree_id", "text", "node.loss_start", "node.loss_end"))).alias("above"))
    given = trees.join(before, F.col("tree_id") == F.col("_tree"), "left").select("text", "nodes", "conversations", "above")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, nodes, conversations, above in zip(*(batch[c] for c in ("text", "nodes", "conversations", "above"))):
                above = [] if above is None else list(above)
                texts = {None: text} | {t["tree_id"]: t["text"] for t in above}
                for c in conversations:
                    formatted = "".join(t["text"] for t in above)
                    loss = [unescape(t["text"][t["loss_start"]:t["loss_end"]]) for t in reversed(above)]
                    if c["node"] >= 0:
                        node = nodes[c["node"]]
                        spans = [(a["tree"], a["start"], a["end"]) for a in node["attends"]] + [(None, node["start"], node["end"])]
                        formatted = "".join(texts[t][a:b] for t, a, b in spans)
                        at, own = c["node"], []
                        while at >= 0:
                            own.append(unescape(text[nodes[at]["loss_start"]:nodes[at]["loss_end"]]))
                            at = nodes[at]["parent"]
                        loss = own + loss
                    turns, learned = parse(formatted), "".join(reversed(loss))
                    said = "".join(f"{role}\n{said}\n" for role, said in turns)
                    out.append((c["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                                hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"])

    return given.mapInPandas(run, """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
                                     loss_sha256 string, formatted_chars long""")
