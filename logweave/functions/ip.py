"""IPv4 text extraction and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The request address of app logs: the first "requestip":"a.b.c.d" with digit runs.
REQUEST_IP_PATTERN = r'"requestip":"(\d+\.\d+\.\d+\.\d+)"'
# Access-log client address written between "- " and " - -".
DASHED_IP_PATTERN = r"- (\d+\.\d+\.\d+\.\d+) - -"
# Short-link redirect address; each '.' matches any character.
LOOSE_IP_PATTERN = r"- (\d+.\d+.\d+.\d+) -"
# A whole value that is four dotted digit groups.
DOTTED_QUAD = r"^\d+\.\d+\.\d+\.\d+$"


def ip_to_long(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for dotted text whose four groups are 0-255, else NULL."""
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    value = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
             + F.shiftleft(octets[2], 8) + octets[3])
    ok = ip.rlike(DOTTED_QUAD)
    for o in octets:
        ok = ok & o.between(0, 255)
    return F.when(ok, value)
