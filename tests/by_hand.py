"""Naive reference implementations of the models and friend graph that process one user and one event at a time."""

import numpy as np

from tests.helpers import read_table_rows


def load_weights(data_dir: str, table: str = "model_weights") -> dict[str, np.ndarray]:
    rows = read_table_rows(data_dir, table)
    return {row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in rows}


def load_histories(data_dir: str, min_events: int = 1) -> dict[int, list[int]]:
    rows = read_table_rows(data_dir, "user_sequences")
    return {
        row["user_id"]: row["cells"] for row in rows if len(row["cells"]) >= min_events
    }


def load_user_vectors(data_dir: str, split: str = "train") -> dict[int, np.ndarray]:
    return {
        row["user_id"]: np.array(row[f"{split}_vec"])
        for row in read_table_rows(data_dir, "user_vectors")
    }


def load_adjacency(data_dir: str, users) -> dict[int, set[int]]:
    adjacency = {user: set() for user in users}
    for row in read_table_rows(data_dir, "friendships"):
        src, dst = row.values()
        if src != dst and src in adjacency and dst in adjacency:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def get_undirected_edges(adjacency: dict[int, set[int]]) -> set[tuple[int, int]]:
    return {(src, dst) for src in adjacency for dst in adjacency[src] if src < dst}


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def leaky_relu(x, slope):
    return np.where(x > 0, x, slope * x)


def rec_state(w: dict, cells: list[int]) -> np.ndarray:
    hidden_state = np.zeros(len(w["rec.b"]))
    for cell in cells:
        hidden_state = np.tanh(
            w["rec.w"] @ w["rec.emb"][cell] + w["rec.u"] @ hidden_state + w["rec.b"]
        )
    return hidden_state


def normalized_rec_state(w: dict, cells: list[int]) -> np.ndarray:
    return (rec_state(w, cells) - w["rec.mean"]) / np.sqrt(w["rec.var"] + 1e-5) * w[
        "rec.scale"
    ] + w["rec.shift"]


def rec_scores(w: dict, cells: list[int]) -> np.ndarray:
    return w["rec.head_w"] @ normalized_rec_state(w, cells) + w["rec.head_b"]


def rank_cells(scores: np.ndarray) -> list[int]:
    return sorted(range(len(scores)), key=lambda cell: (-scores[cell], cell))


def lstm_state(w: dict, cells: list[int]) -> np.ndarray:
    hidden_state = cell_state = np.zeros(w["lstm.u"].shape[1])
    for cell in cells:
        i, f, g, o = np.split(
            w["lstm.w"] @ w["lstm.emb"][cell]
            + w["lstm.u"] @ hidden_state
            + w["lstm.b"],
            4,
        )
        cell_state = sigmoid(f) * cell_state + sigmoid(i) * np.tanh(g)
        hidden_state = sigmoid(o) * np.tanh(cell_state)
    return hidden_state


def transformer_output(w: dict, cells: list[int]) -> np.ndarray:
    def dense(name, x):
        return w[f"{name}.w"] @ x + w[f"{name}.b"]

    def layer_norm(name, x):
        return (x - x.mean()) / np.sqrt(x.var() + 1e-5) * w[f"{name}.scale"] + w[
            f"{name}.shift"
        ]

    states = [
        dense("input", w["emb"][cell]) + w["pos"][pos] for pos, cell in enumerate(cells)
    ]
    for layer in ("layer1", "layer2"):
        queries, keys, values = (
            np.reshape(
                [
                    dense(f"{layer}.{proj}", layer_norm(f"{layer}.norm1", x))
                    for x in states
                ],
                (-1, 4, 32),
            )
            for proj in ("query", "key", "value")
        )
        for pos, x in enumerate(states):
            attn = np.exp(
                (keys[: pos + 1] * queries[pos]).sum(axis=2, keepdims=True)
                / np.sqrt(32)
            )
            z = x + dense(
                f"{layer}.mix",
                ((attn * values[: pos + 1]).sum(axis=0) / attn.sum(axis=0)).ravel(),
            )
            u = dense(f"{layer}.inner", layer_norm(f"{layer}.norm2", z))
            states[pos] = z + dense(
                f"{layer}.outer",
                u * sigmoid(np.sqrt(8 / np.pi) * (u + 0.044715 * u**3)),
            )
    return layer_norm("final", states[-1])


def mean_encoding(w: dict, adjacency: dict, x: dict) -> dict:
    for depth, layer in enumerate("122"):
        means = {
            i: np.mean([x[j] for j in adjacency[i]] or [0 * x[i]], axis=0) for i in x
        }
        x = {
            i: w[f"sage.self{layer}"] @ x[i]
            + w[f"sage.neigh{layer}"] @ means[i]
            + w[f"sage.b{layer}"]
            for i in x
        }
        if depth < 2:
            x = {i: leaky_relu(x[i], w["sage.slope"]) for i in x}
    return x


def attention_encoding(w: dict, adjacency: dict, x: dict) -> dict:
    for layer in "123":
        projected, updated = {j: w[f"gat.left{layer}"] @ x[j] for j in x}, {}
        for i in x:
            messages = np.array([projected[j] for j in [i, *adjacency[i]]])
            logits = (
                leaky_relu(messages + w[f"gat.right{layer}"] @ x[i], 0.2)
                @ w[f"gat.att{layer}"]
            )
            updated[i] = w[f"gat.b{layer}"] + np.average(
                messages, axis=0, weights=np.exp(logits - logits.max())
            )
        x = {i: leaky_relu(updated[i], w.get(f"gat.slope{layer}", 1)) for i in x}
    return x


def compute_metric(name: str, k: int, ranks: list[int]) -> float:
    gain = {
        "hits": lambda rank: 1,
        "map": lambda rank: 1 / rank,
        "ndcg": lambda rank: 1 / np.log2(rank + 1),
    }[name]
    return float(np.mean([gain(rank) if rank <= k else 0 for rank in ranks]))
