"""Foreign-key graph of one schema: cycle breaking, levels and strong components.

These helpers work on one schema's table graph, which holds one node per table
and one edge per foreign-key constraint.  Spark calls them once per schema
(``applyInPandas`` grouped by schema), so each call sees only metadata of a
single schema.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Edge:
    child: str
    parent: str
    name: str
    nullable: bool


def _byte_key(text: str) -> bytes:
    return text.encode("utf-8")


def _find_cycle(nodes: list[str], edges: list[Edge]) -> list[Edge] | None:
    """Edges of one directed cycle, searched in a fixed order, or None."""
    out: dict[str, list[Edge]] = {n: [] for n in nodes}
    for e in sorted(edges, key=lambda e: _byte_key(e.name)):
        out.setdefault(e.child, []).append(e)
    state: dict[str, int] = {}
    for start in sorted(out, key=_byte_key):
        if state.get(start):
            continue
        path: list[Edge] = []
        stack = [(start, iter(out[start]))]
        on_path = {start: 0}
        state[start] = 1
        while stack:
            node, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                stack.pop()
                state[node] = 2
                on_path.pop(node, None)
                if path:
                    path.pop()
                continue
            if nxt.parent in on_path:
                return path[on_path[nxt.parent]:] + [nxt]
            if state.get(nxt.parent):
                continue
            state[nxt.parent] = 1
            on_path[nxt.parent] = len(path) + 1
            path.append(nxt)
            stack.append((nxt.parent, iter(out.get(nxt.parent, []))))
    return None


def break_cycles(nodes: list[str], edges: list[Edge]) -> list[Edge]:
    """Edges to defer so that the remaining graph is acyclic.

    While a cycle remains, one of its edges is removed: the nullable edge with
    the smallest constraint name, else the smallest constraint name.  A final
    pass restores every removed edge that no longer closes a cycle.
    """
    active = list(edges)
    removed: list[Edge] = []
    while True:
        cycle = _find_cycle(nodes, active)
        if cycle is None:
            break
        pool = [e for e in cycle if e.nullable] or cycle
        victim = min(pool, key=lambda e: _byte_key(e.name))
        active.remove(victim)
        removed.append(victim)
    for e in list(reversed(removed)):
        if _find_cycle(nodes, active + [e]) is None:
            active.append(e)
            removed.remove(e)
    return removed


def levels(nodes: list[str], edges: list[Edge]) -> dict[str, int]:
    """Generation level: 0 without parents, else one more than the highest parent."""
    parents: dict[str, set[str]] = {n: set() for n in nodes}
    for e in edges:
        if e.child != e.parent:
            parents[e.child].add(e.parent)
    memo: dict[str, int] = {}

    def level(n: str, seen: frozenset[str]) -> int:
        if n in memo:
            return memo[n]
        if n in seen:
            raise ValueError(f"cycle through table {n!r} after deferral")
        ps = parents.get(n, set())
        memo[n] = 0 if not ps else 1 + max(level(p, seen | {n}) for p in ps)
        return memo[n]

    for n in nodes:
        level(n, frozenset())
    return memo


def strong_groups(nodes: list[str], edges: list[Edge]) -> dict[str, list[str]]:
    """For each table on a cycle (self-references included), its strong component."""
    index: dict[str, int] = {}
    low: dict[str, int] = {}
    on_stack: set[str] = set()
    stack: list[str] = []
    out: dict[str, list[str]] = {n: [] for n in nodes}
    self_loop = set()
    for e in edges:
        out.setdefault(e.child, []).append(e.parent)
        if e.child == e.parent:
            self_loop.add(e.child)
    groups: dict[str, list[str]] = {}
    counter = 0
    for root in sorted(out, key=_byte_key):
        if root in index:
            continue
        work = [(root, iter(out[root]))]
        index[root] = low[root] = counter
        counter += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            node, it = work[-1]
            nxt = next(it, None)
            if nxt is not None:
                if nxt not in index:
                    index[nxt] = low[nxt] = counter
                    counter += 1
                    stack.append(nxt)
                    on_stack.add(nxt)
                    work.append((nxt, iter(out.get(nxt, []))))
                elif nxt in on_stack:
                    low[node] = min(low[node], index[nxt])
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[node])
            if low[node] == index[node]:
                members = []
                while True:
                    m = stack.pop()
                    on_stack.discard(m)
                    members.append(m)
                    if m == node:
                        break
                if len(members) > 1 or node in self_loop:
                    ordered = sorted(members, key=_byte_key)
                    for m in members:
                        groups[m] = ordered
    return groups
