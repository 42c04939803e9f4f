"""Plain-Python statements of URL rules, used as brute-force references in tests."""

import re

_URL = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)(.*)$", re.S)
PORTS = {"http": "80", "https": "443", "ftp": "21"}


def jtrim(s):
    return s.strip("".join(chr(i) for i in range(33)))


def canon(u):
    if u is None:
        return None
    u = jtrim(u)
    m = _URL.match(u)
    if not m:
        return None
    scheme, auth, rest = m.group(1).lower(), m.group(2), m.group(3)
    if scheme not in PORTS:
        return f"{scheme}://{auth}{rest}"
    hm = re.match(r"^(.*?)(?::([0-9]*))?$", auth, re.S)
    host, port = hm.group(1).lower(), hm.group(2) or ""
    if host == "":
        return None
    port_part = "" if port in ("", PORTS[scheme]) else ":" + port
    rest = rest.split("#", 1)[0]
    if rest == "" or rest.startswith("?"):
        rest = "/" + rest
    while True:
        new = re.sub(r"/(?!\.\./)[^/]+/\.\./", "/", rest)
        new = re.sub(r"^/\.\./", "/", new)
        new = new.replace("//", "/")
        if new == rest:
            break
        rest = new
    return f"{scheme}://{host}{port_part}{rest}"


def host_of(u):
    m = re.search(r"://([^/:?#]*)", u.strip(" "))
    return m.group(1).lower() if m else ""
