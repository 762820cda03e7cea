"""Composed jobs: each module groups the reports of one business area."""
