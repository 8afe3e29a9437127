"""wattlake: a Spark-native bronze / silver / gold lake for energy statistics.

Raw statistical feeds (SDMX series, JSON-lines envelopes, CSV code lists,
JDBC tables) are landed as bronze text, typed into silver tables with
explicit contracts, and published as a labelled gold wide table plus
summary marts.  Every step is a DataFrame transformation, so Catalyst and
adaptive execution choose the physical plan.
"""

from wattlake.session import local_session
from wattlake.lake import Lake

__all__ = ["local_session", "Lake"]
