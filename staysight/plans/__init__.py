"""Multi-step jobs: storage, full builds, incremental refreshes and daily runs."""
