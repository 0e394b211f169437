"""Video id extraction from user-entered URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    try_url_decode,
    when,
)

from chatgauge.functions.common import ColumnOrName, as_column
from chatgauge.functions.text import trim_whitespace

# Groups: host, path, query. ``parse_url`` would reject the spaces and invalid escapes in user-entered URLs.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*+:)?//([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
_VIDEO_PARAMETER_PATTERN = r"(?:^|&)(?:v|%76)=([^&]++)"
_VIDEO_PATH_PATTERN = r"^/(?:live|shorts)/([^/]*+)"


@dataclass(frozen=True)
class VideoSite:
    """Hostnames for a video site's full and short URLs."""

    host: str = "youtube.com"
    short_host: str = "youtu.be"


def _decode_parameter(value: Column) -> Column:
    """Decode a form-encoded value, preserving percent signs that are not part of a valid escape."""
    return try_url_decode(regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def video_id(url_or_id: ColumnOrName, site: VideoSite = VideoSite()) -> Column:
    """Extract the video id from a watch, live, shorts or short URL. Bare ids are trimmed; other input is unchanged."""
    url_or_id = as_column(url_or_id)
    trimmed = trim_whitespace(url_or_id)
    host, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    video_param = regexp_extract(query, _VIDEO_PARAMETER_PATTERN, 1)
    id_from_full_url = (
        when(video_param != "", _decode_parameter(video_param))
        .when(
            path.rlike(_VIDEO_PATH_PATTERN),
            regexp_extract(path, _VIDEO_PATH_PATTERN, 1),
        )
        .otherwise(url_or_id)
    )
    return (
        when(~url_or_id.contains("/"), trimmed)
        .when(host.contains(site.host), id_from_full_url)
        .when(host.contains(site.short_host), ltrim(path, lit("/")))
        .otherwise(url_or_id)
    )
