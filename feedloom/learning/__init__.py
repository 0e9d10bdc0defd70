"""Models trained on the feeds: tier prediction, cancellation risk, customer segmentation and contract inference."""
