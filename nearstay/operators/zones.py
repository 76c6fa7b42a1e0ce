"""One shuffle that brings each probe together with everything that it can reach.

A join by cell would shuffle a probe a dozen times, and again for each cluster that it opens. A *zone* is
a large cube of cells. A probe goes to the zone in which it lies, and an *entry*, a site or a cluster, to
its own and to any that is a single cell away. All joins by cell then take place within the tasks.

A crowded zone is cut into pieces: each share of its probes beside each share of its entries.
A *plain* zone has a single share of entries, all from one table. One join in one task finds all that a probe reaches.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import is_valid_point
from nearstay.functions.numbers import double
from nearstay.operators import grid, joins
from nearstay.operators.grid import AXES, POINT_COLUMNS
from nearstay.operators.joins import measured, row_bytes, union_all
from nearstay.operators.versions import latest_per_key
from nearstay.session import get_shuffle_partitions
from nearstay.sources.workspace import prepare_for_aggregation

# The cells along each side of a zone.
ZONE_CELLS = 16

# A piece has about this many bytes of entries, which its task holds in memory.
PIECE_BYTES = 2**24

# No zone is cut for fewer probes than this, even if cores stay idle.
FEW_PROBES = 2**11

# The columns that tell where a row was sent. Joining or grouping by keys that include TASK takes no shuffle.
TASK = "zone_task"
PIECE = (TASK, "zone_id", "zone_piece")

_ZONE = [f"zone_{a}" for a in AXES]


class ZonePartitioner:
    """The pieces in which stored probes meet entries that are at most one cell of this `side` away.

    Entries stay in one share if they agree in the `by` columns and in their cell of side `unit_side`.
    Positions are computed anew after the shuffle, since they would be half of its bytes.
    """

    _WANTED = "probe_load > 0 AND entry_load > 0"

    def __init__(
        self,
        probes: DataFrame,
        entries: Sequence[DataFrame],
        side: float,
        unit_side: float,
        by: Sequence[str],
    ):
        self._side = side
        self._unit = [*_cells("site_", unit_side), *by]
        loads = [
            self._in_zones_around(rows).selectExpr(
                *_ZONE, f"{row_bytes(rows)} AS bytes", f"{at} AS entry_table"
            )
            for at, rows in enumerate(entries)
        ]
        own_zone = (
            f"floor({cell} / {ZONE_CELLS}) AS {name}"
            for cell, name in zip(_cells("", side), _ZONE)
        )
        placed = grid.with_cartesian_coords(probes).selectExpr(
            *probes.columns, *own_zone
        )
        self._stored, self._placed = probes, placed
        self._plan = measured(
            union_all([*loads, placed.selectExpr(*_ZONE, "1L AS probes")])
            .groupBy(_ZONE)
            .agg(
                F.expr(f"sum(probes) / {_probes_per_chunk(probes)} AS probe_load"),
                F.expr(f"sum(bytes) / {PIECE_BYTES} AS entry_load"),
                F.expr("max(entry_table) AS last_table"),
            )
            .filter(self._WANTED)
            .drop("last_table")
            .withColumn("zone_id", F.monotonically_increasing_id())
        )
        full_pieces = "sum(greatest(probe_load * ceil(entry_load), entry_load * ceil(probe_load)))"
        needed = (
            prepare_for_aggregation(self._plan.rows).selectExpr(full_pieces).first()[0]
            or 0
        )
        self._tasks = max(ceil(needed), get_shuffle_partitions(probes.sparkSession))
        self.probes = grid.with_cartesian_coords(
            self._dealt(placed, probes.columns, own="probe", other="entry")
        )

    def join(
        self, frontier: DataFrame, entries: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join rows that stem from `probes`, and still have their PIECE columns, to one table of the entries."""
        dealt = self._dealt(
            self._in_zones_around(entries), self._unit, own="entry", other="probe"
        )
        if "site_latitude" in entries.columns:
            position = grid.to_cartesian("site_latitude", "site_longitude")
            dealt = dealt.withColumns(
                {
                    f"site_{a}": F.expr(f"coalesce({sql}, 0D)")
                    for a, sql in position.items()
                }
            )
        return frontier.join(dealt.hint("shuffle_hash"), [*PIECE, *keys])

    def _in_zones_around(self, entries: DataFrame) -> DataFrame:
        """Copy each entry into the zones from which a probe can reach it."""
        around = (
            f"explode(sequence(floor(({cell} - 1) / {ZONE_CELLS}), floor(({cell} + 1) / {ZONE_CELLS}))) AS {name}"
            for cell, name in zip(_cells("site_", self._side), _ZONE)
        )
        return entries.selectExpr("*", *around)

    def _dealt(
        self, rows: DataFrame, unit: Sequence[str], own: str, other: str
    ) -> DataFrame:
        """Deal each row into one share of its own side, by its `unit`, and copy it for each share of the other."""
        columns = [name for name in rows.columns if name not in _ZONE]
        return (
            rows.join(self._plan.hinted(), _ZONE)
            .selectExpr(
                "*",
                f"pmod(xxhash64({', '.join(unit)}), ceil({own}_load)) AS {own}_share",
                f"explode(sequence(0L, ceil({other}_load) - 1)) AS {other}_share",
            )
            .selectExpr(
                *columns,
                "zone_id",
                "nvl(probe_share * ceil(entry_load) + entry_share, 0) AS zone_piece",
            )
            .selectExpr(
                "*",
                f"nvl(int(pmod(hash(zone_id) + zone_piece, {self._tasks})), 0) AS {TASK}",
            )
            .repartitionById(self._tasks, TASK)
        )


class PlainZonePartitioner(ZonePartitioner):
    """Only the plain zones of the first table of entries. Their probes get answers that are never shuffled.

    Probes are dealt by all their columns, so the many rows of one place are spread over the pieces.
    """

    _WANTED = f"{ZonePartitioner._WANTED} AND entry_load <= 1 AND last_table = 0"

    def per_place(self, answer: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """As `radius.per_place`, within each piece. `answer` gets the distinct points with their PIECE columns."""
        place = [*PIECE, *POINT_COLUMNS]
        rows = self.probes.drop(*AXES)
        # Unlike `distinct`, this reads the same columns as the join below, so one shuffle serves both.
        one_each = latest_per_key(
            rows, place, f"xxhash64({', '.join(self._stored.columns)})"
        )
        answers = answer(one_each.select(place))
        findings = [name for name in answers.columns if name not in place]
        return rows.join(answers.hint("shuffle_hash"), place, "left").select(
            *self._stored.columns, *findings
        )

    def left_out(self) -> DataFrame:
        """The stored probes that lie in no such zone, or have no valid point."""
        elsewhere = self._placed.join(self._plan.hinted(), _ZONE, "anti").drop(*_ZONE)
        return elsewhere.unionByName(self._stored.filter(f"NOT {is_valid_point()}"))


def _probes_per_chunk(stored: DataFrame) -> int:
    """Pieces shrink if full ones would leave cores idle, as those of a lone downtown would."""
    per_core = ceil(
        stored.count() / stored.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(per_core, FEW_PROBES), joins.LEFT_PIECE_ROWS)


def _cells(prefix: str, side: float) -> list[str]:
    return [f"floor({prefix}{a} * {double(1 / side)})" for a in AXES]
