"""Maximum inner product search between a block of users and a block of products."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.kernels.arrays import as_matrix

MATCH_SCHEMA = pa.schema(
    {
        "user_no": pa.string(),
        "product_code": pa.string(),
        "score": pa.float64(),
        "rank": pa.int32(),
    }
)

# Number of scores computed at once; small enough to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

_INITIAL_BLOCK_WIDTH = 256
_BLOCK_GROWTH_FACTOR = 4


def find_top_k_matches(users: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """Find each user's top ``k`` products, excluding those in the nullable ``owned`` list."""
    if not users.num_rows or not products.num_rows:
        return MATCH_SCHEMA.empty_table()
    products = _sort_by_norm_desc(products)
    excluded = _get_owned_column_indices(users["owned"].combine_chunks(), products)
    matrices = as_matrix(users["vector"]), as_matrix(products["vector"])
    return _build_match_table(
        users, products, *_search_top_k(*matrices, excluded, min(k, len(products)))
    )


def search_cells(
    batches: Iterator[pa.RecordBatch], products: pa.Table, cells: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Like ``find_top_k_matches`` over all products, but prune cells with no better match."""
    cells = cells.sort_by([("longest", "descending"), ("cell", "ascending")])
    products = _sort_by_norm_desc(products).sort_by("cell")
    vectors = as_matrix(products["vector"])
    sizes = cells["n_members"].to_numpy()
    starts = np.searchsorted(products["cell"].to_numpy(), cells["cell"].to_numpy())
    code_order = pc.rank(products["product_code"]).to_numpy()
    for batch in batches:
        users = as_matrix(batch["vector"])
        owned = _get_owned_column_indices(batch["owned"], products)
        columns = np.zeros((len(users), k), np.int64)
        scores = np.full((len(users), k), -np.inf)
        for cell, rows in _iter_cell_probes(batch["vector"], scores, cells):
            start = starts[cell]
            probe_owned = owned.take(rows)
            excluded = pa.ListArray.from_arrays(
                probe_owned.offsets, probe_owned.values.to_numpy() - start
            )
            cell_vectors = vectors[start : start + sizes[cell]]
            cell_columns, cell_scores = _search_top_k(
                users[rows], cell_vectors, excluded, min(k, len(cell_vectors))
            )
            merged_columns = np.hstack([columns[rows], cell_columns + start])
            merged_scores = np.hstack([scores[rows], cell_scores])
            top_k = np.lexsort((code_order[merged_columns], -merged_scores))[:, :k]
            columns[rows] = np.take_along_axis(merged_columns, top_k, 1)
            scores[rows] = np.take_along_axis(merged_scores, top_k, 1)
        yield from _build_match_table(batch, products, columns, scores).to_batches()


def likeliest_cells(
    users: pa.Array, n_wanted: pa.Array, cells: pa.Table
) -> pa.ListArray:
    """Select each user's top cells by centroid score until they cover ``n_wanted`` products."""
    sizes = cells["n_members"].to_numpy()
    cell_lists = []
    for _, centroid_scores, target_counts in _iter_centroid_scores(
        users, n_wanted, cells
    ):
        order = np.argsort(-centroid_scores, axis=1)
        n_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_selected = np.empty(centroid_scores.shape, bool)
        np.put_along_axis(is_selected, order, n_before < target_counts, axis=1)
        cell_lists.append(_mask_to_cell_lists(is_selected, cells))
    return pa.concat_arrays(cell_lists)


def possible_cells(users: pa.Array, floors: pa.Array, cells: pa.Table) -> pa.ListArray:
    """Select all cells whose score upper bound exceeds each user's threshold in ``floors``.

    The bound is the smaller of two values: the centroid score plus the user's norm times the cell
    radius, and the user's norm times the largest norm in the cell.
    """
    radii = cells["radius"].to_numpy()
    max_norms = cells["longest"].to_numpy()
    cell_lists = []
    for norms, centroid_scores, thresholds in _iter_centroid_scores(
        users, floors, cells
    ):
        upper_bounds = np.minimum(centroid_scores + norms * radii, norms * max_norms)
        cell_lists.append(_mask_to_cell_lists(upper_bounds > thresholds, cells))
    return pa.concat_arrays(cell_lists)


def _sort_by_norm_desc(products: pa.Table) -> pa.Table:
    norms = pa.array(np.linalg.norm(as_matrix(products["vector"]), axis=1))
    return products.append_column("length", norms).sort_by(
        [("length", "descending"), ("product_code", "ascending")]
    )


def _get_owned_column_indices(owned: pa.ListArray, products: pa.Table) -> pa.ListArray:
    columns = pc.index_in(owned.values, products["product_code"].combine_chunks())
    return pa.ListArray.from_arrays(owned.offsets, columns)


def _build_match_table(
    users: pa.Table | pa.RecordBatch,
    products: pa.Table,
    columns: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    rows, positions = np.nonzero(scores > -np.inf)
    matches = [
        users["user_no"].take(rows),
        products["product_code"].take(columns[rows, positions]),
        scores[rows, positions],
        positions + 1,
    ]
    return pa.table(matches, schema=MATCH_SCHEMA)


def _iter_cell_probes(
    users: pa.Array, scores: np.ndarray, cells: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield cells with the user rows to probe them for, starting with each user's best centroid.

    ``cells`` must be sorted by descending maximum norm. The caller updates the top ``scores`` in
    place between iterations, which prunes more of the remaining cells.
    """
    if not scores.size:
        return
    vectors = as_matrix(users)
    thresholds = scores[:, -1]
    score_batches = _iter_centroid_scores(users, pa.array(thresholds), cells)
    best_cells = np.concat(
        [centroid_scores.argmax(axis=1) for _, centroid_scores, _ in score_batches]
    )
    for cell in np.unique(best_cells):
        yield cell, np.flatnonzero(best_cells == cell)

    norms = np.linalg.norm(vectors, axis=1)
    active = np.arange(len(vectors))
    cell_stats = (
        as_matrix(cells["centre"]),
        cells["radius"].to_numpy(),
        cells["longest"].to_numpy(),
    )
    for cell, (centroid, radius, max_norm) in enumerate(zip(*cell_stats)):
        active = active[norms[active] * max_norm > thresholds[active]]
        upper_bounds = vectors[active] @ centroid + norms[active] * radius
        rows = active[
            (upper_bounds > thresholds[active]) & (best_cells[active] != cell)
        ]
        if len(rows):
            yield cell, rows


def _iter_centroid_scores(
    users: pa.Array, values: pa.Array, cells: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the norms, centroid scores and corresponding ``values`` for each batch of users."""
    centroids = as_matrix(cells["centre"]).T
    batch_size = max(1, _SCORES_PER_BATCH // len(cells))
    for start in range(0, len(users), batch_size):
        vectors = as_matrix(users[start : start + batch_size])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        yield norms, vectors @ centroids, values[start : start + batch_size].to_numpy()[
            :, None
        ]


def _mask_to_cell_lists(is_selected: np.ndarray, cells: pa.Table) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(is_selected.sum(axis=1)))
    return pa.ListArray.from_arrays(
        offsets, cells["cell"].to_numpy()[np.nonzero(is_selected)[1]]
    )


def _search_top_k(
    users: np.ndarray, sorted_products: np.ndarray, excluded: pa.ListArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's top ``k`` product indices and scores, best first, padded with ``-inf``.

    ``sorted_products`` must be in descending norm order. An inner product is at most the product
    of the two norms (Cauchy-Schwarz), so the search starts with the largest norms and widens only
    for users whose top ``k`` could still include a vector with a smaller norm.
    """
    user_norms = np.linalg.norm(users, axis=1)
    product_norms = np.linalg.norm(sorted_products, axis=1)
    columns = np.zeros((len(users), k), np.int64)
    scores = np.zeros((len(users), k))
    active = np.arange(len(users))
    width = max(
        k, _INITIAL_BLOCK_WIDTH, np.count_nonzero(product_norms > product_norms[0] / 2)
    )
    while len(active):
        block = sorted_products[:width].T.copy()
        batch_size = max(1, _SCORES_PER_BATCH // block.shape[1])
        for rows in np.split(active, range(batch_size, len(active), batch_size)):
            columns[rows], scores[rows] = _select_top_k(
                users[rows] @ block, excluded.take(rows), k
            )
        if width >= len(product_norms):
            break
        active = active[scores[active, -1] < user_norms[active] * product_norms[width]]
        width *= _BLOCK_GROWTH_FACTOR
    return columns, scores


def _select_top_k(
    scores: np.ndarray, excluded: pa.ListArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    excluded_rows = excluded.value_parent_indices().to_numpy()
    excluded_columns = excluded.flatten().to_numpy()
    in_bounds = (excluded_columns >= 0) & (excluded_columns < scores.shape[1])
    scores[excluded_rows[in_bounds], excluded_columns[in_bounds]] = -np.inf
    columns = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.lexsort((columns, -np.take_along_axis(scores, columns, 1)))
    columns = np.take_along_axis(columns, order, 1)
    return columns, np.take_along_axis(scores, columns, 1)
