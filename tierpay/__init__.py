"""Calculate, publish, audit and plan monthly sales incentives on Spark."""

from tierpay.functions.months import Month
from tierpay.plans.calculation import Calculation
from tierpay.run import Run
from tierpay.scheme import Scheme
from tierpay.sources.inputs import Inputs

__all__ = ["Calculation", "Inputs", "Month", "Run", "Scheme"]
