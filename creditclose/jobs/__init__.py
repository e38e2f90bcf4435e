"""Month-end close jobs: reconcile, store, update and publish the results."""
