"""Reusable DataFrame transformations shared by the analyses in `karyoflow.plans`."""
