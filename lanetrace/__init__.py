"""Movement analytics for team-game telemetry on Apache Spark."""

from lanetrace.operators.cleaning import clean
from lanetrace.operators.samples import Samples, cut_samples
from lanetrace.operators.tracks import Tracks
from lanetrace.session import build_session

__all__ = ["Samples", "Tracks", "build_session", "clean", "cut_samples"]
