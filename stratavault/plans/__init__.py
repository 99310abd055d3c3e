"""The construction-site vault: its mapping, vault builds, current views, marts, refreshes and reports."""
