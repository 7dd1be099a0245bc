"""Plain-Python models of the graph algorithms, for comparing on small graphs."""

from __future__ import annotations

from collections import defaultdict, deque


def simple(edges):
    return {(s, d) for s, d in edges if s != d}


def bfs_all(edges):
    """{(src, dst): hops} for every reachable ordered pair, src != dst."""
    adj = defaultdict(set)
    for s, d in simple(edges):
        adj[s].add(d)
    out = {}
    for s in list(adj):
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            if v != s:
                out[(s, v)] = d
    return out


def closed_walks(edges, max_length=4):
    """The walk-set model of the cycle job: ({k: set of closing ids}, {k: W_k})."""
    e = list(edges)
    sources = {s for s, _ in e}
    w1 = {(s, d) for s, d in e if d in sources}
    walks = {1: w1}
    closing = {}
    prev = w1
    for k in range(2, max_length + 1):
        base = prev if k - 1 == 1 else {(a, b) for a, b in prev if a != b}
        by_start = defaultdict(set)
        for b, c in w1:
            by_start[b].add(c)
        wk = {(a, c) for a, b in base for c in by_start[b]}
        walks[k] = wk
        closing[k] = {a for a, c in wk if a == c}
        prev = wk
    return closing, walks


def weak_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def strong_components(edges):
    reach = bfs_all(edges)
    verts = {v for e in simple(edges) for v in e}
    out = {}
    for v in verts:
        group = [u for u in verts if u == v or ((u, v) in reach and (v, u) in reach)]
        out[v] = min(group)
    return out


def betweenness(edges):
    """Brandes' algorithm on the distinct non-loop edges; {vertex: score}."""
    adj = defaultdict(list)
    verts = set()
    for s, d in simple(edges):
        adj[s].append(d)
        verts.update((s, d))
    score = dict.fromkeys(verts, 0.0)
    for s in verts:
        order, preds = [], defaultdict(list)
        sigma = defaultdict(float)
        sigma[s] = 1.0
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    return score
