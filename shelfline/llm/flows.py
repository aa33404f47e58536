"""Plan byte transfers from old shards to new shards by solving a minimum-cost flow problem.

The network has one node per old shard, new shard and zone, so its size depends only on the number of shards.
Bytes that stay in place cost nothing. Moved bytes are routed through their zone node, and cost extra if they leave it.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"

# One cross-zone move costs less than two intra-zone moves, so avoiding cross-zone traffic never moves extra bytes.
_MOVE_COST = 2
_CROSS_ZONE_COST = 1


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    size: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: "_Arc | None" = None

    @property
    def flow(self) -> int:
        return self.reverse.room


class _FlowNetwork:
    def __init__(self) -> None:
        self.arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self.arcs[tail].append(arc)
        self.arcs[head].append(arc.reverse)
        return arc

    def send_all(self) -> None:
        """Compute a minimum-cost maximum flow using successive shortest paths.

        All augmenting paths with the same cost and hop count are saturated before distances are recomputed.
        """
        while _SINK in (distances := self._distances()):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self.arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while admissible_arcs[_SOURCE]:
                self._push(
                    _SOURCE, admissible_arcs[_SOURCE][-1].room or 1, admissible_arcs
                )

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self.arcs[node]:
                new_distance = cost + arc.cost, hops + 1
                if arc.room and (
                    arc.head not in distances or new_distance < distances[arc.head]
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances

    def _push(
        self,
        node: Hashable,
        flow_limit: int,
        admissible_arcs: dict[Hashable, list[_Arc]],
    ) -> int:
        if node == _SINK:
            return flow_limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][-1]
            if arc.room and (
                pushed_flow := self._push(
                    arc.head, min(flow_limit, arc.room), admissible_arcs
                )
            ):
                arc.room -= pushed_flow
                arc.reverse.room += pushed_flow
                return pushed_flow
            admissible_arcs[node].pop()
        return 0


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the transfers that rebalance shards of the given ``sizes`` into ``capacities``, moving the fewest bytes.

    Shards missing from ``capacities`` are drained. Ties are broken by minimizing the bytes moved between ``zones``.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if total_bytes > sum(capacities.values()) or any(
        capacity < 0 for capacity in capacities.values()
    ):
        raise ValueError(
            f"the capacities must not be negative, and must hold {total_bytes} bytes together"
        )
    network = _FlowNetwork()
    supply_arcs = defaultdict(dict)
    demand_arcs = defaultdict(dict)
    for shard, size in sorted(sizes.items()):
        zone = "zone", zones.get(shard)
        network.connect(_SOURCE, ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        supply_arcs[zone][shard] = network.connect(
            ("old", shard), zone, size, _MOVE_COST
        )
    for shard, capacity in sorted(capacities.items()):
        zone = "zone", zones.get(shard)
        demand_arcs[zone][shard] = network.connect(zone, ("new", shard), capacity)
        network.connect(("new", shard), _SINK, capacity)
    zone_nodes = list(supply_arcs | demand_arcs)
    for zone in zone_nodes:
        network.connect(zone, _BACKBONE, total_bytes, _CROSS_ZONE_COST)
        network.connect(_BACKBONE, zone, total_bytes)
    network.send_all()

    transfers = []
    cross_zone_supplies = deque()
    cross_zone_demands = deque()
    for zone in zone_nodes:
        supplies = _get_nonzero_flows(supply_arcs[zone])
        demands = _get_nonzero_flows(demand_arcs[zone])
        transfers += _match_flows(supplies, demands)
        cross_zone_supplies += supplies
        cross_zone_demands += demands
    return sorted(transfers + _match_flows(cross_zone_supplies, cross_zone_demands))


def _get_nonzero_flows(arcs: Mapping[int, _Arc]) -> deque[tuple[int, int]]:
    return deque((shard, arc.flow) for shard, arc in arcs.items() if arc.flow)


def _match_flows(
    supplies: deque[tuple[int, int]], demands: deque[tuple[int, int]]
) -> list[Transfer]:
    """Decompose the flow through one node into transfers. Unmatched supply or demand remains in its queue."""
    transfers = []
    while supplies and demands:
        transfers.append(
            Transfer(supplies[0][0], demands[0][0], min(supplies[0][1], demands[0][1]))
        )
        for queue in (supplies, demands):
            shard, size = queue.popleft()
            if size > transfers[-1].size:
                queue.appendleft((shard, size - transfers[-1].size))
    return transfers
