"""Bin packing by bin completion, for item sizes given as counts.

A bin is built around the largest item that is left. The fillings of the room
beside it are enumerated, fullest first; fillings in which a larger item could
replace a smaller one are dominated and skipped. Branches that waste more room
than the best known packing allows are pruned, the first best known packing
being that of best fit in decreasing order. Items of one size are alike, so a
filling is used as often as the counts allow at once: the work depends on the
number of sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

Packing = list[tuple[tuple[int, ...], int]]
# Steps of the search for one bin's fillings, and bins tried in the whole search.
FILLING_STEPS = 3_000
SEARCH_STEPS = 4_000
BRANCHES = 3


def bins(packing: Packing) -> int:
    return sum(times for _, times in packing)


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best fit in decreasing order; equal bins are kept together."""
    open_bins: dict[int, dict[tuple[int, ...], int]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in open_bins if r >= size), default=None)
            if room is None:
                open_bins.setdefault(capacity, Counter())[()] += left
                room = capacity
            items, number = open_bins[room].popitem()
            fits = min(room // size, left)
            used = min(number, left // fits)
            if number > used and (room != capacity or items):
                open_bins[room][items] = number - used
            if not open_bins[room]:
                del open_bins[room]
            after = open_bins.setdefault(room - fits * size, {})
            filled = items + (size,) * fits
            after[filled] = after.get(filled, 0) + used
            left -= used * fits
    return [(items, number) for group in open_bins.values() for items, number in group.items() if items]


def fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` with the items left, by decreasing fullness; the search is bounded."""
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    found: dict[tuple[int, ...], int] = {}
    steps = 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and steps < FILLING_STEPS:
        at, left, chosen = stack.pop()
        steps += 1
        while at < len(sizes) and (sizes[at] > left or chosen.count(sizes[at]) >= counts[sizes[at]]):
            at += 1
        if at == len(sizes):
            found[chosen] = left
            if not left and len(found) >= BRANCHES:
                break
            continue
        stack.append((at + 1, left, chosen))
        stack.append((at, left - sizes[at], (*chosen, sizes[at])))
        if found and min(found.values()) == 0 and steps > FILLING_STEPS // 10:
            break
    best: list[tuple[int, ...]] = []
    for chosen in sorted(found, key=lambda c: (found[c], [-s for s in c])):
        waste = found[chosen]
        larger = (s for item in set(chosen) for s in sizes if item < s <= item + waste and chosen.count(s) < counts[s])
        if next(larger, None) is None:
            best.append(chosen)
        if len(best) == BRANCHES:
            break
    yield from best or [()]


def pack(counts: dict[int, int], capacity: int) -> Packing:
    """Pack ``counts[size]`` items of each size into few bins: fillings, and how often each is used."""
    counts = {s: n for s, n in counts.items() if n > 0}
    if any(s <= 0 or s > capacity for s in counts):
        raise ValueError("every size must be from 1 to the capacity")
    total = sum(s * n for s, n in counts.items())
    least = -(-total // capacity)
    best, steps = best_fit(counts, capacity), 0
    # A branch: items left, bins so far, what they waste, and how they are filled.
    stack: list[tuple[dict[int, int], int, int, Packing]] = [(counts, 0, 0, [])]
    while stack and bins(best) > least and steps < SEARCH_STEPS:
        left, used, waste, packing = stack.pop()
        steps += 1
        if not left:
            if used < bins(best):
                best = packing
            continue
        if waste > (bins(best) - 1) * capacity - total:
            continue
        largest = max(left)
        rest = {**left, largest: left[largest] - 1}
        branches = []
        for filling in fillings(rest, capacity - largest):
            items = Counter((largest, *filling))
            times = min(left[s] // n for s, n in items.items())
            after = {s: n - times * items.get(s, 0) for s, n in left.items()}
            lost = times * (capacity - largest - sum(filling))
            branches.append(({s: n for s, n in after.items() if n}, used + times, waste + lost, [*packing, ((largest, *filling), times)]))
        stack.extend(reversed(branches))
    return best
