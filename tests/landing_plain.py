"""A plain-Python reading of the landing-line format, to test the Spark parser against."""

from __future__ import annotations

import datetime as dt
import re

HEADER = ("customer_id,nome_completo,email_pessoal,telefone,gender,SeniorCitizen,Partner,Dependents,"
          "InternetService,TechSupport,Contract,Churn,extracted_at")


def split_fields(line: str):
    """Fields as (text, quoted), or None when the line is malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append(("".join(buf), True))
            j += 1
            if j == n:
                return out
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            out.append((line[i:j], False))
            if j == n:
                return out
            i = j + 1


def parse(line: str):
    """('skipped', None) | ('quarantined', None) | ('good', values)."""
    if line.startswith("﻿"):
        line = line[1:]
    if line == "" or line == HEADER:
        return "skipped", None
    fields = split_fields(line)
    if fields is None or len(fields) != 13:
        return "quarantined", None
    vals = [None if (t == "" and not q) else t for t, q in fields]
    senior = vals[5]
    if senior not in (None, ""):
        if not re.fullmatch(r"[+-]?[0-9]+", senior) or not -2**31 <= int(senior) < 2**31:
            return "quarantined", None
        vals[5] = int(senior)
    else:
        vals[5] = None
    ts = vals[12]
    if ts not in (None, ""):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts):
            return "quarantined", None
        try:
            vals[12] = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "quarantined", None
    else:
        vals[12] = None
    return "good", vals
