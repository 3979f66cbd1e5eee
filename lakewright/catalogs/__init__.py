"""Audits of exported catalog inventories: federation, storage access, sync state and legacy successors."""
