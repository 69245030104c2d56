"""Adjust the end of each source's stretch of a data mix to approximate its quota without splitting documents.

One long document at the end of a short stretch can miss the quota by half, so the few documents near each boundary
are reselected by solving a small knapsack problem. All other documents are selected in seeded order.
"""

# Allowed error as a fraction of a stretch's word count, and the number of knapsack buckets per tolerance interval.
TOLERANCE = 0.01
TOTALS_PER_TOLERANCE = 4


def adjust_stretch_boundaries(
    stretches: list[dict], boundary_docs: list[dict], max_epochs: int
) -> list[dict]:
    """Return a pattern's stretches with ``passes`` added: overrides of the copy counts given by the seeded order.

    ``passes`` maps a document's ``draw`` to its cumulative copy count at the end of the stretch.

    A stretch ends at word offset ``stop``. In seeded order, that is after ``epochs`` full epochs plus the documents up
    to ``last_draw``, leaving a ``shortfall`` of words. Each of ``boundary_docs`` has a ``draw`` and a ``size``.
    """
    sizes, copy_counts, start, adjusted = (
        [doc["size"] for doc in boundary_docs],
        [0] * len(boundary_docs),
        0.0,
        [],
    )
    for stretch in stretches:
        epochs, last_draw = stretch["epochs"], stretch["last_draw"]
        baseline_counts = [
            epochs + (last_draw is not None and doc["draw"] <= last_draw)
            for doc in boundary_docs
        ]
        target_words = stretch["shortfall"] + sum(
            size * (baseline - previous)
            for size, baseline, previous in zip(sizes, baseline_counts, copy_counts)
        )

        # Each deviation from the seeded order costs 1; the penalty for uneven repetition exceeds all of those combined.
        imbalance_penalties = [
            (len(boundary_docs) + 1) * max(epochs - count, count - epochs - 1, 0)
            for count in range(max_epochs + 1)
        ]
        costs = [
            [
                (count != baseline) + imbalance_penalties[count]
                for count in range(previous, max_epochs + 1)
            ]
            for baseline, previous in zip(baseline_counts, copy_counts)
        ]
        added_counts = _min_cost_copy_counts(
            sizes, costs, target_words, TOLERANCE * (stretch["stop"] - start)
        )
        copy_counts, start = [
            previous + added for previous, added in zip(copy_counts, added_counts)
        ], stretch["stop"]
        overrides = {
            doc["draw"]: count
            for doc, count, baseline in zip(boundary_docs, copy_counts, baseline_counts)
            if count != baseline
        }
        adjusted.append(stretch | {"passes": overrides})
    return adjusted


def _min_cost_copy_counts(
    sizes: list[int], costs: list[list[int]], target_words: float, tolerance: float
) -> tuple[int, ...]:
    """Return the lowest-cost copy counts totalling ``target_words`` within ``tolerance``, or else the closest ones."""
    cheapest_counts = tuple(doc_costs.index(min(doc_costs)) for doc_costs in costs)
    if (
        abs(
            sum(size * copies for size, copies in zip(sizes, cheapest_counts))
            - target_words
        )
        <= tolerance
    ):
        return cheapest_counts
    bucket_width, states = max(
        tolerance / TOTALS_PER_TOLERANCE, target_words / 1000, 1
    ), [(0, 0, ())]
    for size, doc_costs in zip(sizes, costs):
        next_states = [
            (total_cost + cost, total_words + copies * size, (*counts, copies))
            for total_cost, total_words, counts in states
            for copies, cost in enumerate(doc_costs)
            if not copies or total_words + copies * size < 2 * target_words
        ]
        states = {
            state[1] // bucket_width: state
            for state in sorted(next_states, reverse=True)
        }.values()
    return min(
        states,
        key=lambda state: (
            max(abs(state[1] - target_words), tolerance),
            state[0],
            abs(state[1] - target_words),
        ),
    )[2]
