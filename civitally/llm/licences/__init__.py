"""Licence detection based on digests of canonicalized licence texts."""
