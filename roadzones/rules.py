"""Tag values and distance thresholds that determine which roads qualify for 30 km/h."""

import hashlib
from dataclasses import dataclass

SOCIAL = "social_facilities"
NOISE = "noise_protection"


@dataclass(frozen=True)
class Rules:
    """An immutable rule set. Derive your own with ``dataclasses.replace(DEFAULT_RULES, ...)``."""

    # Tag values that identify roads, facilities, zebra crossings and dwellings.
    main_classes: tuple[str, ...] = ("primary", "secondary", "tertiary")
    residential_classes: tuple[str, ...] = ("residential",)
    facility_amenities: tuple[str, ...] = (
        "school",
        "kindergarten",
        "childcare",
        "nursing_home",
        "hospital",
    )
    facility_leisure: tuple[str, ...] = ("playground",)
    cared_for_groups: tuple[str, ...] = ("senior",)
    crossing_kinds: tuple[str, ...] = ("zebra",)
    dwelling_buildings: tuple[str, ...] = (
        "residential",
        "apartments",
        "house",
        "terrace",
    )

    # Values of maxspeed that mean "already 30", and non-numeric values that mean "30 or less".
    signed_limits: tuple[str, ...] = ("30", "DE:zone:30")
    slow_words: tuple[str, ...] = (
        "DE:zone:30",
        "DE:zone:20",
        "walk",
        "DE:living_street",
    )
    slow_up_to: int = 30

    # Distances in metres, measured in ``metric_srid``.
    social_radius_m: float = 50
    noise_radius_m: float = 15
    extension_m: float = 150
    closing_m: float = 250
    contact_m: float = 1
    metric_srid: int = 25832

    # Consider every road not known to be low-speed, rather than those tagged with a limit other than 30.
    untagged_roads_count: bool = False
    # Whether triggers next to a residential road also start a zone.
    residential_roads_trigger: bool = True
    # Also fill gaps shorter than this along the same named street.
    street_gap_m: float | None = None
    # Maximum distance for matching a triggered segment by street name. If None, bounding boxes must intersect.
    same_name_m: float | None = None
    # Report the trigger type as the justification for main roads, instead of labelling them all as gap filling.
    name_every_reason: bool = False

    def __post_init__(self) -> None:
        for name in ("social_radius_m", "noise_radius_m", "extension_m", "closing_m"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above 0")

    @property
    def digest(self) -> str:
        """A short hash of the rule set, used to identify which rules produced a stored result."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    @property
    def road_classes(self) -> tuple[str, ...]:
        return (*self.residential_classes, *self.main_classes)

    @property
    def influence_m(self) -> float:
        """The maximum distance at which a feature can affect a road's result."""
        mask_range_m = self.extension_m + 2 * self.closing_m + (self.street_gap_m or 0)
        return max(self.social_radius_m, self.noise_radius_m) + max(
            mask_range_m, self.same_name_m or 0
        )


DEFAULT_RULES = Rules()

DOCUMENTED_RULES = Rules(
    untagged_roads_count=True,
    residential_roads_trigger=False,
    street_gap_m=500,
    same_name_m=650,
    name_every_reason=True,
)

RULE_SETS = {"default": DEFAULT_RULES, "documented": DOCUMENTED_RULES}
