"""Plain-Python answers used to check the Spark jobs."""

import math
import re


def vincenty(lat1, lon1, lat2, lon2):
    """Vincenty's inverse method on WGS 84, iterated to convergence."""
    a = 6378137.0
    f = 1 / 298.257223563
    b = (1 - f) * a
    big_l = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sg = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-14:
            break
    u2s = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u2s / 16384 * (4096 + u2s * (-768 + u2s * (320 - 175 * u2s)))
    big_b = u2s / 1024 * (256 + u2s * (-128 + u2s * (74 - 47 * u2s)))
    ds = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                                           - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * big_a * (sg - ds)


def _unit(lon, lat):
    p, lam = math.radians(lat), math.radians(lon)
    return (math.cos(p) * math.cos(lam), math.cos(p) * math.sin(lam), math.sin(p))


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def winding(ring, lon, lat):
    """Signed angle swept around a point by a closed ring of great-circle arcs."""
    p = _unit(lon, lat)
    total = 0.0
    vs = [_unit(x, y) for x, y in ring]
    for a, b in zip(vs, vs[1:]):
        n1, n2 = _cross(p, a), _cross(p, b)
        total += math.atan2(_dot(_cross(n1, n2), p), _dot(n1, n2))
    return total


def inside_smaller(ring, lon, lat):
    return abs(winding(ring, lon, lat)) > math.pi


def like_regex(pattern):
    """The name-pattern rules written with Python's re module."""
    p = pattern[:50]
    out, i = "", 0
    while i < len(p):
        c = p[i]
        if c == "%":
            out += ".*"
        elif c == "_":
            out += "."
        elif c == "[" and "]" in p[i + 1:] and p[i + 1] != "]":
            j = p.index("]", i + 1)
            body = p[i + 1:j]
            neg = body.startswith("^")
            if neg:
                body = body[1:]
            parts, k = [], 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    parts.append(re.escape(body[k]) + "-" + re.escape(body[k + 2]))
                    k += 3
                else:
                    parts.append(re.escape(body[k]))
                    k += 1
            out += "[" + ("^" if neg else "") + "".join(parts) + "]"
            i = j
        else:
            out += re.escape(c)
        i += 1
    return re.compile(out, re.I | re.S)
