"""Forward and backward passes of the neural scorer over one batch.

Each product is a row of an embedding table, indexed by its *slot*. A user is represented by the
mean of the embeddings in their history. As in neural collaborative filtering (He et al., 2017), the
score is a weighted inner product of the two vectors plus the output of a hidden layer over both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.kernels.arrays import as_lists, as_matrix

Weights = dict[str, np.ndarray]

NEGATIVES_PER_PAIR = 4

_USER_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 8192
_LEARNING_RATE = 0.04
_EMBEDDING_DECAY = 0.02


def init_layers(n_factors: int, n_hidden: int, seed: int) -> Weights:
    """Initialize the layer weights shared by all products."""
    rng = np.random.default_rng(seed)
    layers = {
        "factor_out": np.ones(n_factors),
        "hidden_in": rng.normal(0, n_factors**-0.5, (2 * n_factors, n_hidden)),
        "hidden_bias": np.zeros(n_hidden),
        "hidden_out": rng.normal(0, 0.05, n_hidden),
    }
    return {name: values.astype(np.float32) for name, values in layers.items()}


def build_network(layers: Weights, product_rows: np.ndarray) -> Weights:
    """Combine the shared layers with product rows, each an embedding followed by a bias."""
    return {
        **layers,
        "embedding": product_rows[:, :-1],
        "slot_bias": product_rows[:, -1],
    }


def pack_layers(layers: Weights, width: int) -> np.ndarray:
    """Pack the layers into rows as wide as product rows, so one aggregation averages both."""
    values = np.concat([layer.ravel() for layer in layers.values()])
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)


def unpack_layers(rows: np.ndarray, like: Weights) -> Weights:
    """Invert ``pack_layers``, taking the layer names and shapes from ``like``."""
    parts = np.split(rows.ravel(), np.cumsum([layer.size for layer in like.values()]))
    return {name: part.reshape(like[name].shape) for name, part in zip(like, parts)}


def predict_probabilities(
    layers: Weights, users: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Return a score between 0 and 1 for each aligned pair of user vector and product row."""
    logits = _forward(build_network(layers, products), users, np.arange(len(products)))[
        0
    ]
    return _sigmoid(logits.astype(np.float64))


def rank_lists(
    batches: Iterator[pa.RecordBatch],
    products: pa.Table,
    layers: Weights,
    keep_unknown: bool,
) -> Iterator[pa.RecordBatch]:
    """Score and rank each user's sorted ``codes`` against their ``vector``, one row per code."""
    for batch in batches:
        product_rows = as_matrix(products["row"])
        popularity = products["n_users"].to_numpy()
        users = as_matrix(batch["vector"])
        passthrough = batch.drop_columns(["vector", "codes"])
        codes = batch["codes"].flatten()
        parent_indices = batch["codes"].value_parent_indices()
        slots = pc.index_in(codes, products["product_code"].combine_chunks())
        candidates = pa.record_batch(
            {"owner": parent_indices, "code": codes, "slot": slots.fill_null(-1)}
        )
        for chunk in _iter_owner_batches(
            candidates if keep_unknown else candidates.filter(slots.is_valid())
        ):
            user_idx = chunk["owner"].to_numpy()
            slot = chunk["slot"].to_numpy()
            scores = np.where(
                slot < 0,
                0.0,
                predict_probabilities(layers, users[user_idx], product_rows[slot]),
            )
            n_users = np.where(slot < 0, 0, popularity[slot])
            yield pa.record_batch(
                {
                    **dict(
                        zip(
                            passthrough.column_names, passthrough.take(user_idx).columns
                        )
                    ),
                    "product_code": chunk["code"],
                    "score": scores,
                    "n_users": n_users,
                    "rank": _rank_within_groups(user_idx, scores),
                    "baseline_rank": _rank_within_groups(user_idx, n_users),
                }
            )


def select_shard_products(histories: pa.Table, products: pa.Table) -> pa.Table:
    """Select the products a shard trains. ``products`` must hold all slots in order, from 1."""
    slots = [
        pc.list_flatten(histories[name]).to_numpy() for name in ("slots", "decoys")
    ]
    return products.take(np.unique(np.concat(slots)) - 1)


def train_shard(
    histories: pa.Table, products: pa.Table, layers: Weights, seed: int
) -> pa.Table:
    """Train a model replica on one shard, given the ``row`` of each ``slot`` the shard uses.

    Returns the updated product rows, plus the packed layers under negative slot numbers.
    """
    histories, products = histories.sort_by("lot"), products.sort_by("slot")
    shard_slots = products["slot"].to_numpy()
    slots, negative_pool = (
        histories[name].combine_chunks() for name in ("slots", "decoys")
    )
    trained = train(
        build_network(layers, as_matrix(products["row"])),
        pa.ListArray.from_arrays(
            slots.offsets, np.searchsorted(shard_slots, slots.values)
        ),
        np.searchsorted(shard_slots, negative_pool.values),
        np.random.default_rng([seed, histories["shard"][0].as_py()]),
    )
    rows = np.column_stack([trained["embedding"], trained["slot_bias"]])
    packed = pack_layers({name: trained[name] for name in layers}, rows.shape[1])
    output_slots = np.append(np.arange(-len(packed), 0), shard_slots)
    return pa.table({"slot": output_slots, "row": as_lists(np.vstack([packed, rows]))})


def train(
    weights: Weights,
    histories: pa.ListArray,
    negative_pool: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Return the weights after one Adam epoch, sampling negatives from ``negative_pool``."""
    weights = {name: values.copy() for name, values in weights.items()}
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    shuffled = histories.take(rng.permutation(len(histories)))
    for step, start in enumerate(range(0, len(shuffled), _USER_BATCH_SIZE), 1):
        slots, lengths = _flatten(shuffled[start : start + _USER_BATCH_SIZE])
        negatives = rng.choice(negative_pool, (len(slots), NEGATIVES_PER_PAIR))
        for name, gradient in compute_loss_and_gradients(
            weights, slots, lengths, negatives
        )[1].items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            step_size = _LEARNING_RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            weights[name] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def compute_loss_and_gradients(
    weights: Weights, slots: np.ndarray, lengths: np.ndarray, negatives: np.ndarray
) -> tuple[float, Weights]:
    """Compute the log loss of each purchased slot against its ``negatives``, and the gradients.

    ``slots`` holds the concatenated histories. Each slot is scored against the rest of its history
    (leave-one-out) to prevent label leakage.
    """
    embeddings = weights["embedding"][slots]
    n_others = np.repeat(np.maximum(lengths - 1, 1), lengths)[:, None].astype(
        embeddings.dtype
    )
    targets = np.column_stack([slots, negatives])
    users = np.repeat(
        _leave_one_out_sum(embeddings, lengths) / n_others, targets.shape[1], axis=0
    )
    labels = np.tile(np.arange(targets.shape[1]) == 0, len(slots))

    logits, products, inputs, hidden = _forward(weights, users, targets.ravel())
    loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum()
    loss += _EMBEDDING_DECAY / 2 * np.square(embeddings).sum()

    grad_logits = _sigmoid(logits) - labels
    grad_factors = grad_logits[:, None] * weights["factor_out"]
    grad_hidden = grad_logits[:, None] * weights["hidden_out"] * (hidden > 0)
    grad_users, grad_products = np.hsplit(grad_hidden @ weights["hidden_in"].T, 2)
    grad_history = (
        (grad_users + grad_factors * products).reshape(*targets.shape, -1).sum(axis=1)
    )
    grad_embeddings = (
        _leave_one_out_sum(grad_history / n_others, lengths)
        + _EMBEDDING_DECAY * embeddings
    )

    gradients = {
        "embedding": np.zeros_like(weights["embedding"]),
        "slot_bias": np.bincount(
            targets.ravel(), grad_logits, len(weights["slot_bias"])
        ),
        "factor_out": grad_logits @ (users * products),
        "hidden_in": inputs.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "hidden_out": grad_logits @ hidden,
    }
    np.add.at(
        gradients["embedding"], targets.ravel(), grad_products + grad_factors * users
    )
    np.add.at(gradients["embedding"], slots, grad_embeddings)
    return float(loss), gradients


def _forward(
    weights: Weights, users: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    products = weights["embedding"][slots]
    inputs = np.hstack([users, products])
    hidden = np.maximum(inputs @ weights["hidden_in"] + weights["hidden_bias"], 0)
    logits = (users * products) @ weights["factor_out"] + hidden @ weights["hidden_out"]
    return logits + weights["slot_bias"][slots], products, inputs, hidden


def _iter_owner_batches(candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices small enough to score at once, without splitting an ``owner`` group."""
    group_ids = candidates["owner"].to_numpy()
    starts = np.unique(
        np.searchsorted(group_ids, group_ids[::_CANDIDATE_BATCH_SIZE])
    ).tolist()
    return (
        candidates[start:end]
        for start, end in zip(starts, [*starts[1:], len(group_ids)])
    )


def _rank_within_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rank from 1 by descending value within the sorted ``group_ids``; ties keep input order."""
    ranks = np.empty(len(group_ids), np.int32)
    ranks[np.lexsort((-values, group_ids))] = np.arange(
        len(group_ids)
    ) - np.searchsorted(group_ids, group_ids)
    return ranks + 1


def _flatten(histories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return histories.flatten().to_numpy(), histories.value_lengths().to_numpy()


def _segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _leave_one_out_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(_segment_sum(values, lengths), lengths, axis=0) - values


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
