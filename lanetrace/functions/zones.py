"""Map zones on the unit square. All boundaries are exclusive."""

from __future__ import annotations

from dataclasses import dataclass

from lanetrace.functions.literals import double
from lanetrace.functions.numbers import scaled
from lanetrace.schema import MAP_WIDTH

UNIT_X = scaled("pos_x", MAP_WIDTH)
UNIT_Z = scaled("pos_z", MAP_WIDTH)


def strictly_between(value: str, bound_a: str, bound_b: str) -> str:
    """Check whether ``value`` is strictly between two bounds, given in either order."""
    bounds = f"{bound_a}, {bound_b}"
    return f"({value} > least({bounds}) AND {value} < greatest({bounds}))"


@dataclass(frozen=True)
class MapLayout:
    """Zone geometry: two lanes along the map edges, a central square and the surrounding jungle."""

    # Arena dimensions: the lane width, the gap between lane and jungle, and the distance
    # from the map edge to the central square in lane widths.
    lane_width: float = 0.17
    jungle_padding: float = 0.02
    mid_inset: float = 2.1

    x: str = UNIT_X
    z: str = UNIT_Z

    def zone_tests(self) -> dict[str, str]:
        """Return a SQL predicate per zone that checks whether a row's position is inside it."""
        near, far = self.lane_width, 1 - self.lane_width
        middle = (self.mid_inset * near, 1 - self.mid_inset * near)
        jungle = (near + self.jungle_padding, far - self.jungle_padding)
        return {
            "top": f"{self._box((0, near), (near, 1))} OR {self._box((near, far), (far, 1))}",
            "mid": self._box(middle, middle),
            "bot": f"{self._box((near, 1), (0, near))} OR {self._box((far, 1), (near, far))}",
            "jungle": f"{self._box(jungle, jungle)} AND NOT {self._box(middle, middle)}",
        }

    def _box(self, x_range: tuple[float, float], z_range: tuple[float, float]) -> str:
        in_x_range = strictly_between(self.x, *map(double, x_range))
        in_z_range = strictly_between(self.z, *map(double, z_range))
        return f"({in_x_range} AND {in_z_range})"


ARENA = MapLayout()
