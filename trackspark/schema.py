"""Column vocabularies of the track catalogue.

Operators are generic and take column lists as parameters; these are the
defaults the catalogue jobs pass.
"""

from __future__ import annotations

# Leftover row index written by the CSV exporter; it is the row identity.
INDEX_COL = "row_index"
ROW_ID = "row_id"

# Free-text columns cleaned before any report groups on them.
TEXT5 = ["Artist", "Track", "Album", "Title", "Channel"]

# The nine audio descriptors.
AUDIO9 = [
    "Danceability",
    "Energy",
    "Loudness",
    "Speechiness",
    "Acousticness",
    "Instrumentalness",
    "Liveness",
    "Valence",
    "Tempo",
]

# Video and stream engagement counts.
ENGAGE4 = ["Views", "Likes", "Comments", "Stream"]

# The fifteen model features, in the order the scaler and models use.
FEAT15 = [
    "Danceability",
    "Energy",
    "Key",
    "Loudness",
    "Speechiness",
    "Acousticness",
    "Instrumentalness",
    "Liveness",
    "Valence",
    "Tempo",
    "Duration_ms",
    "Views",
    "Likes",
    "Comments",
    "Stream",
]

# Audio features offered on the dashboard's two-dimensional density chart.
DENSITY6 = ["Danceability", "Energy", "Loudness", "Valence", "Speechiness", "Acousticness"]

# Radar chart features of the segment dashboard.
RADAR6 = ["Danceability", "Energy", "Acousticness", "Instrumentalness", "Liveness", "Valence"]

# Heat map features of the segment dashboard: the model features without duration.
HEATMAP14 = [c for c in FEAT15 if c != "Duration_ms"]

# Metrics of the "top tracks" report.
TOP_METRICS6 = ["Views", "Stream", "Danceability", "Energy", "Speechiness", "Instrumentalness"]

# Pitch-class names for Key values 0..11.
KEY_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

LABEL_COL = "Cluster_KMeans"

# Column names and types of the converted catalogue table.
CATALOG_DDL = (
    "row_index bigint, Artist string, Url_audio string, Track string, Album string, "
    "Album_type string, Uri string, Danceability double, Energy double, Key double, "
    "Loudness double, Speechiness double, Acousticness double, Instrumentalness double, "
    "Liveness double, Valence double, Tempo double, Duration_ms double, Url_video string, "
    "Title string, Channel string, Views double, Likes double, Comments double, "
    "Description string, Licensed boolean, official_video boolean, Stream double"
)


def z_name(col: str) -> str:
    """Name of the standardized copy of a feature column."""
    return f"z_{col}"


Z15 = [z_name(c) for c in FEAT15]
