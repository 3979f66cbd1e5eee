"""Parity checks that verify notebook output tables are unchanged after a migration."""
