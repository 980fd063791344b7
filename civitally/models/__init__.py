"""Models trained on the records to help offices plan their workload.

Prediction jobs train on all data before the last full calendar year and hold out the rest. They
return predictions alongside actual outcomes, so every run can be evaluated.
"""
