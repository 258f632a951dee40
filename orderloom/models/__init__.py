"""Models trained on the prepared data. Test rows are used only for evaluation."""
