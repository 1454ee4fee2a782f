"""Two-way labelling of a small graph by a minimum cut."""

from __future__ import annotations


def source_side(balance: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``balance`` is each node's capacity from the source less its capacity to the
    sink; ``links`` are (node, node, capacity) both ways. Nodes that no flow can
    settle fall to the sink. Shortest augmenting paths are saturated until none is left.
    """
    n = len(balance)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, forth: int, back: int) -> None:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((forth, back))

    for node, spare in enumerate(balance):
        if spare > 0:
            link(source, node, spare, 0)
        elif spare < 0:
            link(node, sink, -spare, 0)
    for a, b, capacity in links:
        link(a, b, capacity, capacity)
    while True:
        level = {source: 0}
        queue = [source]
        for node in queue:
            for e in out[node]:
                if room[e] and ends[e] not in level:
                    level[ends[e]] = level[node] + 1
                    queue.append(ends[e])
        if sink not in level:
            return [node in level for node in range(n)]
        at = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if not room[e])
                node = ends[path[cut] ^ 1]
                del path[cut:]
            while at[node] < len(out[node]):
                e = out[node][at[node]]
                if room[e] and level.get(ends[e]) == level[node] + 1:
                    break
                at[node] += 1
            else:
                if node == source:
                    break
                node = ends[path.pop() ^ 1]
                at[node] += 1
                continue
            path.append(e)
            node = ends[e]
