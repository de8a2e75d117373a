"""The school pipeline: layers, mart, reports, checks, audits and jobs."""
