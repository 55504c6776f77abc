"""DataFrame operators of a scan: cells, sampling, detection, verdicts, tagging."""
